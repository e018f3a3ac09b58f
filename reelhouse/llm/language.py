"""Language identification from hashed subwords, trained by stochastic gradient descent.

A text is the mean of the embeddings of its subwords (short runs of bytes
within words, with the word's borders), hashed into a fixed number of
buckets; a linear softmax over it gives a probability for each language.
All labelled texts are learned from: they are spread over tasks, each task
trains weights on its portion in numpy, and the weights are averaged.  Each
text also calibrates the probabilities and the rejection, scored by weights
that were learned without it.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from reelhouse.llm.shared import slices

#: Bytes of the subwords, and buckets they are hashed into.
SUBWORDS, BUCKETS = (3, 4), 1 << 14
#: Size of an embedding, passes over a portion, texts a step, and learning rate.
SIZE, EPOCHS, STEP, RATE = 16, 12, 32, 0.5
#: Texts that one task learns from.
PORTION = 6000
#: Parts of all texts; weights are learned without each of them once, to score it.
PARTS = 3
#: Buckets whose weights are averaged in one group.
AVERAGED = 1024
#: Share of rightly labelled texts that calibration may reject, and steps in which it counts their scores.
REJECTED, SCORE_STEPS = 0.0005, 10_000
SHARPNESS = (0.25, 0.5, 1.0, 2.0, 4.0, 8.0)
#: Weight of a language that was not among the texts learned from.
UNSEEN = -100.0
UNDETERMINED = "und"
_FOUND = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("accepted", BooleanType())])

# ASCII letters in lower case; other ASCII characters are borders between words.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[128:] = np.arange(128, 256)
for _code in range(ord("a"), ord("z") + 1):
    _LETTERS[[_code, _code - 32]] = _code


def subword_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all texts' subwords, and the number of the text each is from."""
    coded = [b" " + text.encode() + b" " for text in texts]
    data = _LETTERS[np.frombuffer(b"".join(coded), np.uint8)]
    owner = np.repeat(np.arange(len(coded), dtype=np.int32), [len(x) for x in coded])
    border = data == 32
    buckets, owners = [], []
    for length in SUBWORDS:
        n = len(data) - length + 1
        value = np.full(max(n, 0), length, np.uint32)
        inside = np.ones(max(n, 0), bool)
        for i in range(length):
            value = (value ^ data[i : i + n]) * np.uint32(16777619)
            if 0 < i < length - 1:
                inside &= ~border[i : i + n]
        value = value[inside]
        buckets.append(((value ^ (value >> np.uint32(15))) % np.uint32(BUCKETS)).astype(np.int32))
        owners.append(owner[:n][inside])
    return np.concatenate(buckets), np.concatenate(owners)


@dataclass
class LanguageModel:
    """Weights of each bucket for each language, with the calibration of the scores."""

    languages: list[str]
    weights: np.ndarray
    sharpness: float = 1.0
    threshold: float = 0.0

    def means(self, texts: list[str]) -> np.ndarray:
        """Mean weight of each text's subwords for each language."""
        buckets, owner = subword_buckets(texts)
        counts = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
        sums = [np.bincount(owner, self.weights[buckets, k], len(texts)) for k in range(len(self.languages))]
        return np.stack(sums, axis=1) / counts[:, None]

    def probabilities(self, means: np.ndarray) -> np.ndarray:
        powers = np.exp(self.sharpness * (means - means.max(axis=1, keepdims=True)))
        return powers / powers.sum(axis=1, keepdims=True)


def _text_part(texts: list[str]) -> np.ndarray:
    """The part of each text; equal texts share one, so none is scored by weights learned from a copy."""
    return np.array([crc32(text.encode()) % PARTS for text in texts], np.int64)


def _fit(counts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> np.ndarray:
    """Weights of each bucket for languages 0 to the largest of ``labels``, all of which occur.

    A rare language's texts are repeated until it has its even share of the steps.
    """
    languages = int(labels.max()) + 1
    random = np.random.default_rng(7)
    embeddings = random.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32)
    softmax = np.zeros((SIZE, languages), np.float32)
    of_languages = [np.flatnonzero(labels == k) for k in range(languages)]
    learned = np.concatenate([np.resize(rows, max(len(rows), len(labels) // languages)) for rows in of_languages])
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        random.shuffle(learned)
        for start in range(0, len(learned), STEP):
            rows = learned[start : start + STEP]
            inputs = np.zeros((len(rows), BUCKETS), np.float32)
            for i, row in enumerate(rows):
                buckets, shares = counts[row]
                inputs[i, buckets] = shares
            hidden = inputs @ embeddings
            scores = hidden @ softmax
            scores = np.exp(scores - scores.max(axis=1, keepdims=True))
            error = scores / scores.sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), labels[rows]] -= 1
            back = error @ softmax.T
            softmax -= rate * hidden.T @ error
            # A text's mean spreads its gradient thinly over many buckets; a larger rate makes up for it.
            embeddings -= 20 * rate / len(rows) * inputs.T @ back
    return embeddings @ softmax


def _subword_shares(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The different buckets of each text's subwords, and the share of the subwords in each."""
    buckets, owner = subword_buckets(texts)
    keys, times = np.unique(owner.astype(np.int64) * BUCKETS + buckets, return_counts=True)
    ends = np.searchsorted(keys, np.arange(1, len(texts)) * BUCKETS)
    found = zip(np.split((keys % BUCKETS).astype(np.uint16), ends), np.split(times.astype(np.float32), ends))
    return [(own, n / max(n.sum(), 1)) for own, n in found]


def _learned_weights(labelled: DataFrame, languages: list[str], portions: int) -> np.ndarray:
    """Weights for each part, bucket and language, learned from all texts outside the part.

    They are NaN for a language that has no texts there.
    """

    def learn(batches):
        counts, labels, parts = [], [], []
        for batch in slices(batches, 200):
            texts = batch["text"].to_pylist()
            counts += _subword_shares(texts)
            labels += [languages.index(x) for x in batch["lang"].to_pylist()]
            parts.append(_text_part(texts))
        if not counts:
            return
        labels, parts = np.array(labels), np.concatenate(parts)
        for part in range(PARTS):
            rows = np.flatnonzero(parts != part)
            present, own = np.unique(labels[rows], return_inverse=True)
            # One language alone cannot be told from others.
            if len(present) < 2:
                continue
            weights = _fit([counts[row] for row in rows], own)
            weights -= weights.mean(axis=1, keepdims=True)
            for k, language in enumerate(present.tolist()):
                for start in range(0, BUCKETS, AVERAGED):
                    values = weights[start : start + AVERAGED, k].astype("<f4").tobytes()
                    yield pa.record_batch([[part], [language], [start], [values]], schema=kind)

    def average(rows: pa.Table) -> pa.Table:
        values = [np.frombuffer(x.as_py(), "<f4") for x in rows["weights"]]
        mean = np.sum(values, axis=0, dtype=np.float64) / len(values)
        return pa.Table.from_arrays([*(rows[name][:1] for name in group), pa.array([mean.astype("<f4").tobytes()])], schema=kind)

    group = ["part", "language", "start"]
    kind = pa.schema([*((name, pa.int32()) for name in group), ("weights", pa.binary())])
    columns = "part int, language int, start int, weights binary"
    # Every task gets texts from all over the table, also where it is sorted by language.
    spread = labelled.repartition(portions).sortWithinPartitions(F.xxhash64("text"), "lang")
    found = spread.mapInArrow(learn, columns).groupBy(*group).applyInArrow(average, columns).toArrow()
    weights = np.full((PARTS, BUCKETS, len(languages)), np.nan)
    for row in found.to_pylist():
        weights[row["part"], row["start"] : row["start"] + AVERAGED, row["language"]] = np.frombuffer(row["weights"], "<f4")
    return weights


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of all rows where both are given.

    Tasks learn from up to about ``PORTION`` texts each, and what reaches
    the driver are averaged weights and counts of scores, however many
    texts there are.  Texts without a letter teach nothing.  Scores below
    those of nearly all rightly labelled texts are rejected later.  Without
    labelled texts the model knows no language.
    """
    labelled = labelled.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0)))
    languages = sorted(sizes)
    weights = _learned_weights(labelled, languages, -(-sum(sizes.values()) // PORTION))
    seen = ~np.isnan(weights)
    without = [LanguageModel(languages, np.where(seen[part], weights[part], UNSEEN)) for part in range(PARTS)]

    def scored(batches):
        for batch in slices(batches, 200):
            texts, labels = batch["text"].to_pylist(), np.array([languages.index(x) for x in batch["lang"].to_pylist()])
            parts = _text_part(texts)
            for part in np.unique(parts).tolist():
                rows = np.flatnonzero(parts == part)
                model = without[part]
                means = model.means([texts[row] for row in rows])
                for model.sharpness in SHARPNESS:
                    chances = model.probabilities(means)
                    loss = -np.log(chances[np.arange(len(rows)), labels[rows]] + 1e-12)
                    right = chances.argmax(axis=1) == labels[rows]
                    step = np.where(right, np.floor(chances.max(axis=1) * SCORE_STEPS), -1).astype(np.int32)
                    columns = np.full(len(rows), model.sharpness), step, loss
                    yield pa.record_batch([pa.array(x) for x in columns], names=["sharpness", "step", "loss"])

    scores = labelled.mapInArrow(scored, "sharpness double, step int, loss double")
    counted = scores.groupBy("sharpness", "step").agg(F.count("*").alias("n"), F.sum("loss").alias("loss")).toPandas()
    sharpness = float(counted.groupby("sharpness")["loss"].sum().idxmin())
    right = counted[(counted["sharpness"] == sharpness) & (counted["step"] >= 0)].sort_values("step")
    reached = right["n"].cumsum() > REJECTED * (right["n"].sum() - 1)
    threshold = float(right["step"][reached].iloc[0]) / SCORE_STEPS if len(right) else 0.0
    mean = np.where(seen, weights, 0).sum(axis=0) / np.maximum(seen.sum(axis=0), 1)
    return LanguageModel(languages, mean, sharpness, threshold)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, a quarter of all, by its id; never for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc`` (all columns), ``lang_pred``, ``score`` (0 to 1) and whether the language is ``accepted``.

    Only the text is looked at.  A null text or one without a letter is
    ``und`` with score 0 and rejected, as is every text if the model knows
    no language.  Repeated rows stay; an empty table gives an empty one.
    """

    # Only the texts go to Python; all other columns wait for the result in the JVM.
    @F.pandas_udf(_FOUND)
    def identified(texts: pd.Series) -> pd.DataFrame:
        found = []
        for start in range(0, len(texts), 200):
            part = texts.iloc[start : start + 200].tolist()
            rows = [(UNDETERMINED, 0.0, False)] * len(part)
            asked = [i for i, text in enumerate(part) if text is not None] if model.languages else []
            if asked:
                chances = model.probabilities(model.means([part[i] for i in asked]))
                for i, best, score in zip(asked, chances.argmax(axis=1).tolist(), chances.max(axis=1).tolist()):
                    rows[i] = model.languages[best], score, score >= model.threshold
            found += rows
        pa.default_memory_pool().release_unused()
        return pd.DataFrame(found, columns=_FOUND.names)

    # Spark would run it once more for each filter on its result if it could move it.
    identified = identified.asNondeterministic()
    readable = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return docs.select(F.struct("*").alias("doc"), identified(readable).alias("found")).select("doc", "found.*")
