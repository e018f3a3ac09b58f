"""A quality classifier that reads bytes: a small convolutional network, trained in numpy.

A text's bytes fall into chunks, each of which overlaps the next by the
width of a filter less one, so every window of a text is seen once.  Learned
filters give each window a response; a chunk keeps the largest of each
filter, and the mean over all chunks of a text, whatever its length, gives
one probability.  Training needs a bounded sample of labelled texts; scoring
reads each text whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.shared import slices

#: Bytes a filter sees, number of filters, numbers a byte is embedded in, and windows of a chunk.
WIDTH, FILTERS, SIZE, CHUNK = 5, 16, 8, 256
#: Labelled texts of each label learned from, as expected by the sampling, and chunks of each, spread over the whole text.
SAMPLE_PER_LABEL, SAMPLE_CHUNKS = 1500, 4
#: Passes over the sample, texts a step, learning rate and decay of the weights.
EPOCHS, STEP, RATE, DECAY = 10, 32, 0.01, 1e-4
#: Texts with at least this chance of the good label count as good.
THRESHOLD = 0.3
#: Bytes scored at once.
SCORED_BYTES = 1 << 15


@dataclass
class QualityModel:
    """Each filter's response to each byte at each place in its window, and how responses add up to a score."""

    responses: np.ndarray
    weights: np.ndarray
    bias: float

    def _largest(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The largest response of each filter between each first and second of ``bounds``."""
        size = len(data) - WIDTH + 1
        found = self.responses[0][data[:size]]
        for k in range(1, WIDTH):
            found += self.responses[k][data[k : k + size]]
        return np.maximum.reduceat(found, bounds, axis=0)[::2]

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The chance of the good label for each text."""
        sums = np.zeros((len(texts), FILTERS))
        parts, owners, sizes, bounds, place = [], [], [], [], 0

        def add() -> None:
            data = np.frombuffer(b"".join(parts) + bytes(WIDTH), np.uint8)
            pooled = np.tanh(self._largest(data, np.array(bounds)).astype(np.float64))
            np.add.at(sums, owners, pooled * np.array(sizes)[:, None])

        for i, text in enumerate(texts):
            windows = window_count(len(text))
            text += bytes(WIDTH)
            for first in range(0, windows, SCORED_BYTES):
                last = min(first + SCORED_BYTES, windows)
                for at in range(first, last, CHUNK):
                    owners.append(i)
                    sizes.append(chunk_size(len(text) - WIDTH, at))
                    bounds += [place + at - first, place + min(at + CHUNK, last) - first]
                # A part has the bytes that its last windows reach into, so parts stay apart.
                parts.append(text[first : last + WIDTH - 1])
                place += len(parts[-1])
                if place >= SCORED_BYTES:
                    add()
                    parts, owners, sizes, bounds, place = [], [], [], [], 0
        if parts:
            add()
        total = np.array([max(len(text), 1) for text in texts])
        return 1 / (1 + np.exp(-(sums / total[:, None] @ self.weights + self.bias)))


def window_count(length: int) -> int:
    """Windows of a text: one from each byte, and one of zeros after it if its last chunk has room."""
    return min(length + 1, max(1, -(-length // CHUNK)) * CHUNK)


def chunk_size(length: int, start: int) -> int:
    """Bytes of a text in the chunk from ``start``; an empty text has one chunk that counts as one."""
    return max(1, min(CHUNK, length - start))


def sampled_chunks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """``SAMPLE_CHUNKS`` chunks of each text, spread evenly over it, and the share of each in what is learned of it."""
    found = np.zeros((len(texts), SAMPLE_CHUNKS, CHUNK + WIDTH - 1), np.uint8)
    sizes = np.zeros(found.shape[:2])
    for i, text in enumerate(texts):
        chunks = max(1, -(-len(text) // CHUNK))
        for j in range(SAMPLE_CHUNKS):
            start = chunks * j // SAMPLE_CHUNKS * CHUNK
            part = text[start : start + found.shape[2]]
            found[i, j, : len(part)] = np.frombuffer(part, np.uint8)
            sizes[i, j] = chunk_size(len(text), start)
    return found, sizes / sizes.sum(axis=1, keepdims=True)


def fit(chunks: np.ndarray, shares: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> QualityModel:
    """Learn from sampled chunks of texts (see ``sampled_chunks``) by stochastic gradient descent with momentum."""
    random = np.random.default_rng(11)
    state = {
        "bytes": random.normal(0, 0.5, (256, SIZE)),
        "filters": random.normal(0, 0.3, (WIDTH, SIZE, FILTERS)),
        "weights": random.normal(0, 0.3, FILTERS),
        "bias": np.zeros(1),
    }
    mean, square = ({name: np.zeros_like(x) for name, x in state.items()} for _ in range(2))
    steps = 0
    for epoch in range(EPOCHS):
        order = random.permutation(len(labels))
        rate = RATE * (1 - epoch / EPOCHS)
        for start in range(0, len(order), STEP):
            rows = order[start : start + STEP]
            data = chunks[rows]
            responses = (state["bytes"] @ state["filters"]).astype(np.float32)
            found = responses[0][data[..., :CHUNK]]
            for k in range(1, WIDTH):
                found += responses[k][data[..., k : k + CHUNK]]
            # The windows that win are all that learning needs.
            best = found.argmax(axis=2)
            largest = np.tanh(np.take_along_axis(found, best[:, :, None], axis=2)[:, :, 0].astype(np.float64))
            share = shares[rows][:, :, None]
            pooled = (largest * share).sum(axis=1)
            chance = 1 / (1 + np.exp(-(pooled @ state["weights"] + state["bias"])))
            error = (chance - labels[rows]) * importance[rows] / len(rows)
            back = error[:, None, None] * state["weights"] * (1 - largest**2) * share
            change = {"weights": pooled.T @ error, "bias": np.array([error.sum()])}
            per_byte = np.zeros((WIDTH, 256, FILTERS))
            text, chunk, filters = np.indices(best.shape)
            for k in range(WIDTH):
                np.add.at(per_byte[k], (data[text, chunk, best + k], filters), back)
            change["filters"] = np.einsum("bs,kbf->ksf", state["bytes"], per_byte)
            change["bytes"] = np.einsum("kbf,ksf->bs", per_byte, state["filters"])
            steps += 1
            for name, x in state.items():
                step = change[name] + DECAY * x
                mean[name] += 0.1 * (step - mean[name])
                square[name] += 0.001 * (step**2 - square[name])
                x -= rate * (mean[name] / (1 - 0.9**steps)) / (np.sqrt(square[name] / (1 - 0.999**steps)) + 1e-8)
    return QualityModel((state["bytes"] @ state["filters"]).astype(np.float32), state["weights"], float(state["bias"][0]))


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from the texts of ``docs`` whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    About ``SAMPLE_PER_LABEL`` ids of each label are drawn by a hash of the
    id, and only their chunks reach the trainer; a label that is drawn more
    thinly counts more, so that scores keep the labels' true shares.  An id
    that repeats is used once.  Without labelled texts every score is 0.5.
    """
    marked = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    sizes = {row["quality"]: row["count"] for row in marked.groupBy("quality").count().collect()}
    if not sizes:
        return QualityModel(np.zeros((WIDTH, 256, FILTERS), np.float32), np.zeros(FILTERS), 0.0)
    share = F.create_map(*(F.lit(x) for label, n in sizes.items() for x in (label, 1_000_000 * SAMPLE_PER_LABEL / n)))
    drawn = marked.where(F.pmod(F.xxhash64("doc_id", F.lit("drawn")), F.lit(1_000_000)) < share[F.col("quality")])
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def run(batches):
        for batch in slices(batches, 200):
            chunks, shares = sampled_chunks([text.encode() for text in batch["text"].to_pylist()])
            columns = [pa.array([x.tobytes() for x in table], pa.binary()) for table in (chunks, shares)]
            yield pa.record_batch([batch["doc_id"], batch["quality"], *columns], names=["doc_id", "quality", "chunks", "shares"])

    # The sample is small whatever the corpus, so the documents are not shuffled to meet it.
    sample = texts.join(F.broadcast(drawn.dropDuplicates(["doc_id"])), "doc_id")
    sample = sample.mapInArrow(run, "doc_id bigint, quality int, chunks binary, shares binary").dropDuplicates(["doc_id"])
    rows = sample.toArrow().sort_by("doc_id")
    chunks = np.frombuffer(b"".join(rows["chunks"].to_pylist()), np.uint8).reshape(-1, SAMPLE_CHUNKS, CHUNK + WIDTH - 1)
    shares = np.frombuffer(b"".join(rows["shares"].to_pylist())).reshape(-1, SAMPLE_CHUNKS)
    found = rows["quality"].to_numpy().astype(np.int64)
    importance = np.array([sizes.get(label, 0) for label in (0, 1)]) / np.maximum(np.bincount(found, minlength=2), 1)
    importance = importance[found]
    return fit(chunks, shares, found, importance / max(importance.mean(), 1e-12) if len(found) else importance)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, a fifth of all, by its id; never for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: the good label is likelier) and whether the text is ``predicted`` good (1 or 0).

    Only the text is looked at, all of it.  A null text counts as empty, and
    an empty one has the score of its one chunk of zeros.  A null ``doc_id``
    stays, repeated rows score alike, and an empty table gives an empty one.
    """

    def run(batches):
        for batch in slices(batches, 200):
            scores = model.scores([(text or "").encode() for text in batch["text"].to_pylist()])
            good = pa.array((scores >= THRESHOLD).astype(np.int32))
            yield pa.record_batch([batch["doc_id"], pa.array(scores), good], names=["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double, predicted int")
