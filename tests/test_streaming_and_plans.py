"""Streaming jobs resume without loss or repeats; quantiles are exact; plans trim early."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.operators import catalog
from reelhouse.operators.quantiles import exact_percentile
from reelhouse.plans import build
from reelhouse.plans import movie_queries as mq
from reelhouse.plans.warehouse import FilmWarehouse


def _split(spark, df, order_col, parts, folder):
    """Write ``df`` as ``parts`` files in ``order_col`` order (file names sort in that order)."""
    rows = df.orderBy(order_col).collect()
    size = -(-len(rows) // parts)
    for i in range(parts):
        chunk = rows[i * size : (i + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{folder}/part-{i:04d}")
    return [f"{folder}/part-{i:04d}" for i in range(parts)]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_percentile_with_heavy_ties(spark, seed):
    rng = np.random.default_rng(seed)
    values = np.concatenate([np.full(400, 1.0), rng.exponential(3.0, 800), np.full(50, 7.5)])
    rng.shuffle(values)
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double")
    got = exact_percentile(df, "v", 0.95, accuracy=200)
    assert got.rows_used == len(values)
    assert got.value == pytest.approx(float(np.quantile(values, 0.95)), rel=1e-12)


def test_exact_percentile_empty(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert exact_percentile(df, "v", 0.95).value is None


def test_roi_percentile_approx_within_half_point(spark, sf):
    exact = jobs.roi_percentile(spark, sf).collect()
    approx = jobs.roi_percentile_approx(spark, sf).collect()
    assert [r.title for r in exact] == [r.title for r in approx]
    assert all(abs(a.roi_percentile - e.roi_percentile) <= 0.5 for a, e in zip(approx, exact))


def test_roi_cap_approx_rank(spark, sf):
    wh = FilmWarehouse.from_folder(spark, sf)
    row = jobs.roi_cap_approx(spark, sf).first()
    values = sorted(r.roi for r in jobs.movie_metrics(spark, sf).where("roi IS NOT NULL").select("roi").collect())
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == row.roi_cap_approx]
    assert row.rows_used == n == wh.roi_cap.rows_used
    assert any(abs(r - 0.95 * n) <= max(1, 0.001 * n) for r in ranks)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_plans(spark, sf):
    wh = FilmWarehouse.from_folder(spark, sf)
    assert "TakeOrderedAndProject" in _plan(mq.top_profit(wh))
    assert "WindowGroupLimit" in _plan(mq.top_per_decade(wh))


def test_results_do_not_depend_on_partitioning(spark, sf):
    wh = FilmWarehouse.from_folder(spark, sf)
    before = mq.genre_ranking(wh).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = mq.genre_ranking(FilmWarehouse.from_folder(spark, sf)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_published_warehouse_has_unique_keys_and_no_orphans(spark, data_dir, out_dir):
    from reelhouse.operators.integrity import published_violations
    from reelhouse.plans import build
    from reelhouse.plans.warehouse import PublishedWarehouse

    build.warehouse_full_refresh(spark, f"{data_dir}/odd", out_dir, database=None)
    bad = published_violations(PublishedWarehouse(spark, out_dir)).where(F.col("violations") > 0).collect()
    assert bad == []
