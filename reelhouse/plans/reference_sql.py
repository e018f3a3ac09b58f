"""Reference SQL (DuckDB dialect) for reports that plain SQL can state.

Each constant is a complete query over the raw tables registered as views
named ``movies_metadata``, ``credits``, ``streaming_movies`` and
``movie_denylist``.  The tests run them in DuckDB and compare the results
with the Spark jobs; they cover the reports that need no decoding of the
nested Python-literal fields.
"""

from __future__ import annotations


def _trimmed(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def _number(col: str) -> str:
    t = _trimmed(col)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
        f"THEN CAST({t} AS DOUBLE) END"
    )


# Every raw movie record with parsed fields, return metrics, the cap,
# keep-first flag and the reason it is set aside (NULL when kept).
MOVIE_ROWS = f"""
parsed AS (
    SELECT line_no, id AS raw_id,
           TRY_CAST(trunc({_number("id")}) AS INTEGER) AS movie_id,
           title,
           CASE WHEN regexp_full_match(release_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                THEN TRY_CAST(release_date AS DATE) END AS release_date,
           {_number("runtime")} AS runtime,
           {_number("budget")} AS budget,
           {_number("revenue")} AS revenue,
           {_number("vote_average")} AS vote_average,
           {_number("vote_count")} AS vote_count,
           {_number("popularity")} AS popularity,
           poster_path, overview, original_language
    FROM movies_metadata
),
metrics AS (
    SELECT *,
           revenue - budget AS profit,
           CASE WHEN budget > 0 THEN revenue / budget END AS roi,
           CASE WHEN budget > 0 AND revenue / budget <= 100 THEN revenue / budget END AS roi_clean,
           CASE WHEN budget > 0 THEN vote_average / (budget / 1000000.0) END AS rating_per_million_budget
    FROM parsed
),
cap AS (
    SELECT quantile_cont(roi, 0.95) AS cap, count(roi) AS rows_used
    FROM metrics WHERE movie_id IS NOT NULL
),
capped AS (
    SELECT m.*,
           CASE WHEN m.roi IS NOT NULL THEN least(m.roi, c.cap) END AS roi_capped,
           CASE WHEN m.roi > c.cap THEN 1 ELSE 0 END AS roi_outlier_flag
    FROM metrics m, cap c
),
firsts AS (
    SELECT min(line_no) AS first_line FROM metrics WHERE movie_id IS NOT NULL GROUP BY movie_id
),
movie_rows AS (
    SELECT c.*,
           CASE WHEN c.movie_id IS NULL THEN 'bad_id'
                WHEN f.first_line IS NULL THEN 'duplicate_id'
                WHEN CAST(c.movie_id AS BIGINT) IN (SELECT movie_id FROM movie_denylist) THEN 'denylisted'
                WHEN c.title IS NULL OR trim(c.title, ' ') = '' THEN 'no_title'
           END AS reason
    FROM capped c LEFT JOIN firsts f ON c.line_no = f.first_line
),
fact_movies AS (
    SELECT movie_id,
           title,
           release_date,
           CAST(year(release_date) AS SMALLINT) AS release_year,
           TRY_CAST(round(runtime) AS INTEGER) AS runtime,
           TRY_CAST(round(budget) AS BIGINT) AS budget,
           TRY_CAST(round(revenue) AS BIGINT) AS revenue,
           TRY_CAST(round(profit) AS BIGINT) AS profit,
           TRY_CAST(roi AS DECIMAL(18,6)) AS roi,
           TRY_CAST(roi_clean AS DECIMAL(18,6)) AS roi_clean,
           TRY_CAST(roi_capped AS DECIMAL(18,6)) AS roi_capped,
           CAST(roi_outlier_flag AS TINYINT) AS roi_outlier_flag,
           TRY_CAST(vote_average AS DECIMAL(4,2)) AS vote_average,
           TRY_CAST(round(vote_count) AS INTEGER) AS vote_count,
           TRY_CAST(popularity AS DECIMAL(14,6)) AS popularity,
           TRY_CAST(rating_per_million_budget AS DECIMAL(18,6)) AS rating_per_million_budget,
           CASE WHEN trim(poster_path, ' ') <> '' THEN poster_path END AS poster_path,
           CASE WHEN trim(overview, ' ') <> '' THEN overview END AS overview,
           original_language
    FROM movie_rows WHERE reason IS NULL
)
"""

FACT_MOVIES_SQL = f"WITH {MOVIE_ROWS} SELECT * FROM fact_movies"

MOVIE_QUARANTINE_SQL = f"""WITH {MOVIE_ROWS}
SELECT line_no, raw_id, movie_id, reason FROM movie_rows WHERE reason IS NOT NULL"""

ROI_CAP_SQL = f"WITH {MOVIE_ROWS} SELECT cap AS roi_cap, CAST(rows_used AS BIGINT) AS rows_used FROM cap"

MOVIE_METRICS_SQL = f"""WITH {MOVIE_ROWS}
SELECT line_no, movie_id, budget, revenue, profit, roi, roi_clean, roi_capped,
       CAST(roi_outlier_flag AS INTEGER) AS roi_outlier_flag, rating_per_million_budget
FROM capped WHERE movie_id IS NOT NULL"""

ROI_OUTLIERS_SQL = f"""WITH {MOVIE_ROWS}
SELECT movie_id, title, budget, revenue, roi, roi_capped FROM fact_movies WHERE roi_outlier_flag = 1"""

TOP_PROFIT_SQL = f"""WITH {MOVIE_ROWS}
SELECT title, release_year, budget, revenue, profit,
       CAST(round(roi_clean, 2) AS DOUBLE) AS roi, vote_average
FROM fact_movies WHERE profit IS NOT NULL
ORDER BY profit DESC, movie_id LIMIT 20"""

TOP_ROI_SQL = f"""WITH {MOVIE_ROWS}
SELECT title, release_year, budget, revenue, CAST(round(roi_clean, 2) AS DOUBLE) AS roi, vote_average
FROM fact_movies WHERE roi_clean IS NOT NULL AND budget >= 100000
ORDER BY roi_clean DESC, movie_id LIMIT 20"""

# Means of decimals are taken as exact ratios of integers and rounded half
# away from zero.
YEARLY_TREND_SQL = f"""WITH {MOVIE_ROWS}
SELECT release_year,
       CAST(count(*) AS BIGINT) AS movies_released,
       CAST(sum(profit) AS BIGINT) AS total_profit,
       CAST(round(CAST(sum(roi_clean) AS DECIMAL(38,6)) / count(roi_clean), 2) AS DOUBLE) AS avg_roi,
       CAST(round(CAST(sum(vote_average) AS DECIMAL(38,2)) / count(vote_average), 2) AS DOUBLE) AS avg_rating
FROM fact_movies WHERE release_year >= 1980 AND budget > 0
GROUP BY release_year ORDER BY release_year"""

YOY_PROFIT_GROWTH_SQL = f"""WITH {MOVIE_ROWS},
years AS (
    SELECT release_year, CAST(count(*) AS BIGINT) AS movies, CAST(sum(profit) AS BIGINT) AS total_profit
    FROM fact_movies WHERE release_year >= 1980 AND budget > 0 AND profit IS NOT NULL
    GROUP BY release_year
),
lagged AS (SELECT *, lag(total_profit) OVER (ORDER BY release_year) AS prev_year_profit FROM years)
SELECT release_year, movies, total_profit, prev_year_profit,
       CASE WHEN prev_year_profit <> 0 THEN
            CAST(round(CAST(100 * (total_profit - prev_year_profit) AS DECIMAL(38,0))
                       / CAST(prev_year_profit AS DECIMAL(38,0)), 2) AS DOUBLE) END AS yoy_growth_pct
FROM lagged ORDER BY release_year"""

TOP_PER_DECADE_SQL = f"""WITH {MOVIE_ROWS},
ranked AS (
    SELECT CAST(CAST(floor(release_year / 10) * 10 AS INTEGER) AS VARCHAR) || 's' AS decade,
           CAST(row_number() OVER (PARTITION BY floor(release_year / 10)
                                   ORDER BY profit DESC, movie_id) AS INTEGER) AS decade_rank,
           title, release_year, profit, vote_average
    FROM fact_movies WHERE release_year IS NOT NULL AND profit IS NOT NULL AND budget > 0
)
SELECT * FROM ranked WHERE decade_rank <= 5 ORDER BY decade, decade_rank"""


def _edge_trimmed_lower(col: str) -> str:
    # Unicode white space at both ends: ASCII controls, NEL and every
    # separator (Z*) character; RE2's own \s is ASCII-only.
    space = "[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]"
    return f"regexp_replace(lower({col}), '^{space}+|{space}+$', '', 'g')"


# Catalogue listings with cleaned fields and match keys, every movie's
# match key, the candidate matches, the catalogue fact and its platform
# bridge.  Extends the movie CTEs above.
CATALOG_ROWS = f"""{MOVIE_ROWS},
listings AS (
    SELECT row_index,
           CAST(streaming_id AS INTEGER) AS streaming_id,
           title,
           CAST(release_year AS SMALLINT) AS release_year,
           age AS raw_age,
           rotten_tomatoes AS raw_rt,
           CASE age WHEN 'all' THEN 'All' WHEN '7+' THEN '7+' WHEN '13+' THEN '13+'
                    WHEN '16+' THEN '16+' WHEN '18+' THEN '18+' END AS age_rating,
           TRY_CAST({_number("split_part(rotten_tomatoes, '/', 1)")} AS DECIMAL(5,2)) AS rt_score,
           CAST(netflix AS TINYINT) AS on_netflix,
           CAST(hulu AS TINYINT) AS on_hulu,
           CAST(prime_video AS TINYINT) AS on_prime,
           CAST(disney_plus AS TINYINT) AS on_disney,
           CAST(netflix + hulu + prime_video + disney_plus AS TINYINT) AS platform_count,
           {_edge_trimmed_lower("title")} AS k_title,
           coalesce(CAST(release_year AS INTEGER), 0) AS k_year
    FROM streaming_movies
),
movie_keys AS (
    SELECT movie_id, line_no,
           {_edge_trimmed_lower("title")} AS k_title,
           coalesce(CAST(year(release_date) AS INTEGER), 0) AS k_year
    FROM movie_rows WHERE reason IS NULL
),
title_match AS (
    SELECT l.*, k.movie_id
    FROM listings l LEFT JOIN movie_keys k ON l.k_title = k.k_title AND l.k_year = k.k_year
),
first_listings AS (
    SELECT * FROM listings
    WHERE row_index IN (SELECT min(row_index) FROM listings GROUP BY streaming_id)
),
best_movie AS (
    SELECT k_title, k_year, arg_min(movie_id, line_no) AS movie_id FROM movie_keys GROUP BY k_title, k_year
),
fact_streaming_movies AS (
    SELECT l.streaming_id, b.movie_id, l.title, l.release_year, l.age_rating, l.rt_score,
           l.on_netflix, l.on_hulu, l.on_prime, l.on_disney,
           CASE WHEN b.movie_id IS NOT NULL THEN 'matched' ELSE 'unmatched' END AS match_status,
           l.platform_count
    FROM first_listings l LEFT JOIN best_movie b ON l.k_title = b.k_title AND l.k_year = b.k_year
),
bridge_movie_platforms AS (
    SELECT streaming_id, movie_id, CAST(1 AS TINYINT) AS platform_id FROM fact_streaming_movies WHERE on_netflix = 1
    UNION ALL
    SELECT streaming_id, movie_id, CAST(2 AS TINYINT) FROM fact_streaming_movies WHERE on_hulu = 1
    UNION ALL
    SELECT streaming_id, movie_id, CAST(3 AS TINYINT) FROM fact_streaming_movies WHERE on_prime = 1
    UNION ALL
    SELECT streaming_id, movie_id, CAST(4 AS TINYINT) FROM fact_streaming_movies WHERE on_disney = 1
),
dim_platforms AS (
    SELECT * FROM (VALUES (CAST(1 AS TINYINT), 'Netflix'), (2, 'Hulu'), (3, 'Prime Video'), (4, 'Disney+'))
        AS p(platform_id, platform_name)
),
on_platforms AS (
    SELECT p.platform_name, f.*
    FROM bridge_movie_platforms b
    JOIN dim_platforms p ON b.platform_id = p.platform_id
    JOIN fact_streaming_movies f ON b.streaming_id = f.streaming_id
)
"""


def _half_even_pct(part: str, whole: str, places: int) -> str:
    # 100 * part / whole rounded half to even, in exact integer arithmetic.
    scale = 10**places
    num = f"(100 * {scale} * CAST({part} AS HUGEINT))"
    q, r = f"({num} // {whole})", f"({num} % {whole})"
    bump = f"CASE WHEN 2 * {r} > {whole} OR (2 * {r} = {whole} AND {q} % 2 = 1) THEN 1 ELSE 0 END"
    return f"CASE WHEN {whole} > 0 THEN CAST({q} + {bump} AS DOUBLE) / {scale} END"


CATALOG_TITLE_MATCH_SQL = f"""WITH {CATALOG_ROWS}
SELECT row_index, streaming_id, title, release_year, movie_id FROM title_match"""

FACT_STREAMING_MOVIES_SQL = f"WITH {CATALOG_ROWS} SELECT * FROM fact_streaming_movies"

BRIDGE_MOVIE_PLATFORMS_SQL = f"WITH {CATALOG_ROWS} SELECT * FROM bridge_movie_platforms"

CATALOG_QUARANTINE_SQL = f"""WITH {CATALOG_ROWS}
SELECT row_index, streaming_id, reason FROM (
    SELECT row_index, streaming_id,
           CASE WHEN row_index NOT IN (SELECT row_index FROM first_listings) THEN 'repeated_id'
                WHEN raw_rt IS NOT NULL AND rt_score IS NULL THEN 'bad_rt_score'
                WHEN raw_age IS NOT NULL AND age_rating IS NULL THEN 'unknown_age'
                WHEN release_year IS NULL THEN 'no_year'
           END AS reason
    FROM listings
) WHERE reason IS NOT NULL"""

REPORT_MATCH_RATE_SQL = f"""WITH {CATALOG_ROWS},
counts AS (
    SELECT CAST(count(movie_id) AS BIGINT) AS matched, CAST(count(*) - count(movie_id) AS BIGINT) AS unmatched
    FROM title_match
)
SELECT matched, unmatched, {_half_even_pct("matched", "(matched + unmatched)", 1)} AS match_rate_pct FROM counts"""

REPORT_CATALOG_COVERAGE_SQL = f"""WITH {CATALOG_ROWS}
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(movie_id) AS BIGINT) AS matched,
       CAST(count(rt_score) AS BIGINT) AS with_rt_score,
       CAST(count(age_rating) AS BIGINT) AS with_age_rating,
       CAST(count(*) FILTER (WHERE platform_count = 1) AS BIGINT) AS on_one_platform,
       CAST(count(*) FILTER (WHERE platform_count >= 2) AS BIGINT) AS on_two_or_more
FROM title_match"""

REPORT_PLATFORM_BREAKDOWN_SQL = f"""WITH {CATALOG_ROWS}
SELECT 'Netflix' AS platform_name, CAST(coalesce(sum(on_netflix), 0) AS BIGINT) AS listings FROM title_match
UNION ALL SELECT 'Hulu', CAST(coalesce(sum(on_hulu), 0) AS BIGINT) FROM title_match
UNION ALL SELECT 'Prime', CAST(coalesce(sum(on_prime), 0) AS BIGINT) FROM title_match
UNION ALL SELECT 'Disney+', CAST(coalesce(sum(on_disney), 0) AS BIGINT) FROM title_match"""

REPORT_UNMATCHED_SAMPLE_SQL = f"""WITH {CATALOG_ROWS}
SELECT row_index, title, release_year FROM title_match WHERE movie_id IS NULL ORDER BY row_index LIMIT 10"""

CATALOG_SIZE_SQL = f"""WITH {CATALOG_ROWS}
SELECT platform_name, CAST(count(*) AS BIGINT) AS title_count FROM on_platforms GROUP BY platform_name"""

EXCLUSIVITY_SQL = f"""WITH {CATALOG_ROWS}
SELECT CASE WHEN platform_count = 1 THEN 'Exclusive' ELSE 'Multi-platform' END AS availability_type,
       CAST(count(*) AS BIGINT) AS title_count
FROM fact_streaming_movies GROUP BY 1"""

SCORE_BY_PLATFORM_SQL = f"""WITH {CATALOG_ROWS}
SELECT platform_name, CAST(count(*) AS BIGINT) AS titles,
       CAST(round(CAST(sum(rt_score) AS DECIMAL(38,2)) / count(rt_score), 2) AS DOUBLE) AS avg_rt_score
FROM on_platforms WHERE rt_score IS NOT NULL GROUP BY platform_name"""

AGE_MIX_SQL = f"""WITH {CATALOG_ROWS}
SELECT platform_name, age_rating, CAST(count(*) AS BIGINT) AS title_count
FROM on_platforms WHERE age_rating IS NOT NULL GROUP BY platform_name, age_rating"""

PLATFORM_OVERLAP_SQL = f"""WITH {CATALOG_ROWS},
counts AS (SELECT platform_count, CAST(count(*) AS BIGINT) AS title_count FROM fact_streaming_movies GROUP BY 1)
SELECT platform_count, title_count,
       CAST(round(CAST(100 * title_count AS DECIMAL(38,0)) / (SELECT sum(title_count) FROM counts), 2) AS DOUBLE)
           AS pct_of_catalog
FROM counts"""

PLATFORM_UNMATCHED_BY_YEAR_SQL = f"""WITH {CATALOG_ROWS}
SELECT platform_name, release_year, CAST(count(*) AS BIGINT) AS titles,
       CAST(count(*) - count(movie_id) AS BIGINT) AS unmatched_titles,
       CAST(round(CAST(100 * (count(*) - count(movie_id)) AS DECIMAL(38,0)) / count(*), 2) AS DOUBLE)
           AS unmatched_pct
FROM on_platforms GROUP BY platform_name, release_year"""
