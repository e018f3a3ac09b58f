"""The byte network against a window-by-window version, and its accuracy on texts it did not learn from."""

import numpy as np

from reelhouse.llm import quality


def test_scores_of_whole_texts():
    rng = np.random.default_rng(2)
    model = quality.QualityModel(
        rng.normal(size=(quality.WIDTH, 256, quality.FILTERS)).astype(np.float32), rng.normal(size=quality.FILTERS), 0.1
    )
    texts = [rng.bytes(n) for n in (0, 1, 4, 5, 255, 256, 257, 600, 40_000, 70_000)]

    def plainly(text):
        total = np.zeros(quality.FILTERS)
        for start in range(0, max(len(text), 1), quality.CHUNK):
            part = text[start : start + quality.CHUNK + quality.WIDTH - 1]
            data = np.frombuffer(part + bytes(quality.CHUNK + quality.WIDTH - 1 - len(part)), np.uint8)
            found = [sum(model.responses[k][data[i + k]] for k in range(quality.WIDTH)) for i in range(quality.CHUNK)]
            total += np.tanh(np.max(found, axis=0)) * max(1, min(quality.CHUNK, len(text) - start))
        return 1 / (1 + np.exp(-(total / max(len(text), 1) @ model.weights + model.bias)))

    assert np.allclose(model.scores(texts), [plainly(text) for text in texts], atol=1e-5)
    assert np.allclose(model.scores(texts), [model.scores([text])[0] for text in texts], atol=1e-9)


def test_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    model = quality.train_quality_model(docs, labels.where(~quality.held_out()))
    scored = quality.score_quality(docs, model).join(labels, "doc_id").where(quality.held_out())
    rows = scored.select("quality", "predicted").collect()
    good, poor = ([r.predicted for r in rows if r.quality == label] for label in (1, 0))
    assert len(good) > 500 and len(poor) > 100
    assert np.mean(good) >= 0.98 and np.mean(poor) <= 0.2


def test_odd_rows(spark):
    # Made-up texts: shouting is poor, plain sentences are good.
    good, poor = "the ship left in the morning. ", "BUY!! NOW!! "
    rows = [(i, (good if i % 2 else poor) * (i % 7 + 1), "x") for i in range(200)]
    odd = [(None, None, "x"), (None, "", "x"), (7, rows[7][1], "x"), (900, good * 20_000, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (5, None), (12345, 0)], "doc_id bigint, quality int")
    got = quality.score_quality(docs, quality.train_quality_model(docs, labels)).collect()
    assert len(got) == len(docs.collect()) and all(0 <= r.score <= 1 for r in got)
    assert all(r.predicted == r.doc_id % 2 for r in got if r.doc_id is not None and r.doc_id < 200)
    assert next(r for r in got if r.doc_id == 900).predicted == 1

    none = docs.where("false")
    blank = quality.train_quality_model(none, labels.where("false"))
    assert [r.score for r in quality.score_quality(docs.limit(1), blank).collect()] == [0.5]
    assert quality.score_quality(none, quality.train_quality_model(none, labels)).count() == 0
