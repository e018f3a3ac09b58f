"""Spark jobs against independent DuckDB SQL over the same raw tables."""

import math
from decimal import Decimal

import duckdb
import pytest

from reelhouse import jobs
from reelhouse.plans import reference_sql as ref

RAW = ("movies_metadata", "credits", "streaming_movies", "movie_denylist")

CASES = [
    ("fact_movies", jobs.fact_movies, ref.FACT_MOVIES_SQL, False),
    ("movie_quarantine", jobs.movie_quarantine, ref.MOVIE_QUARANTINE_SQL, False),
    ("roi_cap", jobs.roi_cap, ref.ROI_CAP_SQL, False),
    ("movie_metrics", jobs.movie_metrics, ref.MOVIE_METRICS_SQL, False),
    ("roi_outliers", jobs.roi_outliers, ref.ROI_OUTLIERS_SQL, False),
    ("top_profit", jobs.top_profit, ref.TOP_PROFIT_SQL, True),
    ("top_roi", jobs.top_roi, ref.TOP_ROI_SQL, True),
    ("yearly_trend", jobs.yearly_trend, ref.YEARLY_TREND_SQL, True),
    ("yoy_profit_growth", jobs.yoy_profit_growth, ref.YOY_PROFIT_GROWTH_SQL, True),
    ("top_per_decade", jobs.top_per_decade, ref.TOP_PER_DECADE_SQL, True),
    ("catalog_title_match", jobs.catalog_title_match, ref.CATALOG_TITLE_MATCH_SQL, False),
    ("fact_streaming_movies", jobs.fact_streaming_movies, ref.FACT_STREAMING_MOVIES_SQL, False),
    ("bridge_movie_platforms", jobs.bridge_movie_platforms, ref.BRIDGE_MOVIE_PLATFORMS_SQL, False),
    ("catalog_quarantine", jobs.catalog_quarantine, ref.CATALOG_QUARANTINE_SQL, False),
    ("report_match_rate", jobs.report_match_rate, ref.REPORT_MATCH_RATE_SQL, False),
    ("report_catalog_coverage", jobs.report_catalog_coverage, ref.REPORT_CATALOG_COVERAGE_SQL, False),
    ("report_platform_breakdown", jobs.report_platform_breakdown, ref.REPORT_PLATFORM_BREAKDOWN_SQL, False),
    ("report_unmatched_sample", jobs.report_unmatched_sample, ref.REPORT_UNMATCHED_SAMPLE_SQL, True),
    ("catalog_size", jobs.catalog_size, ref.CATALOG_SIZE_SQL, False),
    ("exclusivity", jobs.exclusivity, ref.EXCLUSIVITY_SQL, False),
    ("score_by_platform", jobs.score_by_platform, ref.SCORE_BY_PLATFORM_SQL, False),
    ("age_mix", jobs.age_mix, ref.AGE_MIX_SQL, False),
    ("platform_overlap", jobs.platform_overlap, ref.PLATFORM_OVERLAP_SQL, False),
    ("platform_unmatched_by_year", jobs.platform_unmatched_by_year, ref.PLATFORM_UNMATCHED_BY_YEAR_SQL, False),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    return v


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(_norm(v) for v in row) for row in con.sql(sql).fetchall()]


@pytest.mark.parametrize("folder", ["sf0.01", "../odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, name, job, sql, ordered):
    path = f"{data_dir}/{folder}" if not folder.startswith("..") else f"{data_dir}/{folder[3:]}"
    got = [tuple(_norm(v) for v in row) for row in job(spark, path).collect()]
    want = _duck(path, sql)
    assert len(got) > 0
    if ordered:
        assert got == want
    else:
        assert sorted(got, key=repr) == sorted(want, key=repr)
