"""DuckDB SQL reference implementations of the trend queries."""

from stacktide.plans.shared_sql import (
    MENTIONS,
    RECENT_COUNTS,
    RECORDS,
    MOMENTUM_SCORE,
    STORED_DAYS,
    TIER_LIST,
    TODAY,
    ascii_lower,
    flatten_signals,
    momentum,
)

MOMENTUM_ORDER = (
    "momentum_score DESC NULLS LAST, appearances DESC, tool, category NULLS LAST"
)


def _category_scores_sql(tool_scores_sql: str) -> str:
    return f"""(
    SELECT category, maturity,
           round_even(sum(round(momentum_score * 100)) / count(momentum_score), 0) / 100
               AS momentum_score,
           count(*) AS tools, sum(appearances)::BIGINT AS appearances
    FROM {tool_scores_sql} WHERE category IS NOT NULL AND maturity IS NOT NULL GROUP BY category, maturity)"""


def _radar_matrix_sql(threshold: float) -> str:
    return f"""
    WITH kept AS (FROM {_category_scores_sql(momentum(30))} WHERE momentum_score >= {threshold}::DOUBLE)
    SELECT maturity, category,
           list_position(list_value{TIER_LIST}, maturity) AS tier_no,
           dense_rank() OVER (ORDER BY category)::INT AS category_no,
           coalesce(momentum_score, 0) AS momentum_score
    FROM (SELECT category, unnest(list_value{TIER_LIST}) AS maturity
          FROM (SELECT DISTINCT category FROM kept))
    LEFT JOIN kept USING (maturity, category)
    WHERE maturity IN (SELECT maturity FROM kept)"""


TOOL_MOMENTUM = f"FROM {momentum(90)} ORDER BY {MOMENTUM_ORDER}"

RANK_MOMENTUM = f"SELECT row_number() OVER (ORDER BY {MOMENTUM_ORDER})::INT AS place, * FROM {momentum(90)}"

CATEGORY_MOMENTUM = f"FROM {_category_scores_sql(momentum(90))}"

RADAR_MATRIX = _radar_matrix_sql(1.2)

RISING_TOOLS = f"""
SELECT row_number() OVER (ORDER BY {MOMENTUM_ORDER})::INT AS place, *
FROM {momentum(30)} WHERE momentum_score >= 0 QUALIFY place <= 20"""

COOLING_TOOLS = f"""
SELECT row_number() OVER (PARTITION BY category ORDER BY momentum_score, last_30d DESC, tool)::INT
           AS place, *
FROM {momentum(90)} WHERE category IS NOT NULL AND momentum_score < 1 QUALIFY place <= 20"""

CATEGORY_DRILLDOWN = f"""
SELECT category, row_number() OVER (PARTITION BY category ORDER BY {MOMENTUM_ORDER})::INT AS place,
       tool, maturity, momentum_score, appearances, last_7d, last_30d, avg_daily_stars
FROM {momentum(90)} WHERE category IS NOT NULL"""

ACTIVE_CATEGORIES = f"""
SELECT row_number() OVER (ORDER BY category)::INT AS place, category
FROM {momentum(90)} WHERE category IS NOT NULL GROUP BY category"""

MOMENTUM_AT_LEAST = f"FROM {momentum(90)} WHERE momentum_score >= 1.2::DOUBLE"

DOMINANT_MATURITY = f"SELECT tool, category, maturity FROM {momentum(90)}"

TOOL_ACTIVITY = (
    f"SELECT tool, category, appearances, avg_daily_stars FROM {momentum(90)}"
)

RECENCY_COUNTS = f"SELECT tool, category, last_7d, last_30d FROM {momentum(90)}"

TRAILING_WINDOW = (
    f"{flatten_signals('tech_signals')} WHERE scraped_date >= {TODAY} - 90"
)

EXPLODE_TOOLS = f"SELECT scraped_date, repo_name, tool, category, maturity, stars_today FROM {MENTIONS}"

DAILY_APPEARANCES = f"""
SELECT scraped_date, count(*) AS appearances FROM {MENTIONS}
WHERE tool = 'Pyrel' AND scraped_date >= {TODAY} - 90 GROUP BY ALL ORDER BY ALL"""

TOOL_SPARKLINES = f"""
WITH counted AS (
    SELECT tool, scraped_date, count(*) AS mentions FROM {MENTIONS}
    WHERE scraped_date BETWEEN {TODAY} - 30 AND {TODAY} GROUP BY ALL
), filled AS (
    SELECT tool, scraped_date,
           CASE WHEN scraped_date IN {STORED_DAYS} THEN coalesce(mentions, 0) END AS appearances
    FROM (SELECT tool, {TODAY} - unnest(range(31))::INT AS scraped_date
          FROM (SELECT DISTINCT tool FROM counted))
    LEFT JOIN counted USING (tool, scraped_date)
)
SELECT *, avg(appearances) OVER (PARTITION BY tool ORDER BY scraped_date ROWS 6 PRECEDING) AS avg_7d
FROM filled"""

MOMENTUM_BY_WINDOW = " UNION ALL ".join(
    f"SELECT {days} AS window_days, * FROM {momentum(days)}"
    for days in (7, 14, 30, 60, 90)
)

MOMENTUM_HISTORY = f"""
SELECT scraped_date + age AS as_of, tool, category,
       coalesce(sum(mentions) FILTER (age <= 7), 0)::BIGINT AS last_7d,
       sum(mentions)::BIGINT AS last_30d, {MOMENTUM_SCORE} AS momentum_score
FROM (SELECT *, unnest(range(31))::INT AS age
      FROM (SELECT tool, category, scraped_date, count(*) AS mentions FROM {MENTIONS} GROUP BY ALL))
WHERE as_of BETWEEN DATE '2024-02-01' AND {TODAY} GROUP BY as_of, tool, category"""

CATEGORY_MOMENTUM_HISTORY = " UNION ALL ".join(
    f"SELECT {as_of} AS as_of, * FROM "
    + _category_scores_sql(
        momentum(30, f"(FROM tech_signals WHERE scraped_date <= {as_of})", as_of)
    )
    for as_of in (f"{TODAY} - {7 * weeks_ago}" for weeks_ago in range(13))
)

MOMENTUM_MOVERS = f"""
FROM (
    SELECT tool, category,
           max(momentum_score) FILTER (as_of = {TODAY} - 7) AS old_score,
           max(momentum_score) FILTER (as_of = {TODAY}) AS new_score,
           CASE WHEN old_score IS NULL AND new_score IS NOT NULL THEN 'entered'
                WHEN new_score IS NULL AND old_score IS NOT NULL THEN 'left'
                WHEN old_score <= 1 AND new_score > 1 THEN 'turned_rising'
                WHEN old_score >= 1 AND new_score < 1 THEN 'turned_cooling' END AS movement
    FROM ({MOMENTUM_HISTORY}) GROUP BY tool, category
) WHERE movement IS NOT NULL"""

MOMENTUM_BACKTEST = f"""
WITH next_week AS (
    SELECT date_trunc('week', scraped_date - 1)::DATE AS as_of, tool, category, count(*) AS mentions
    FROM {MENTIONS} GROUP BY ALL
)
SELECT h.as_of,
       CASE WHEN momentum_score > 1 THEN 'rising' WHEN momentum_score < 1 THEN 'cooling'
            ELSE 'flat' END AS verdict,
       count(*) AS tools, count(*) FILTER (mentions * 31 > last_30d * 7) AS grew,
       grew / tools AS grew_share
FROM ({MOMENTUM_HISTORY}) h
LEFT JOIN next_week n
    ON h.as_of = n.as_of AND h.tool = n.tool AND h.category IS NOT DISTINCT FROM n.category
WHERE isodow(h.as_of) = 1 AND h.as_of < {TODAY} AND last_30d >= 10 GROUP BY h.as_of, verdict"""

CALIBRATED_MOMENTUM = f"""
SELECT tool, last_7d, last_30d, p / usual AS pace,
       if(p > 0, middle - reach, 0) / usual AS lower, (middle + reach) / usual AS upper
FROM (
    SELECT *, nullif(sum(last_7d) OVER () / sum(last_30d) OVER (), 0) AS usual,
           last_7d / last_30d AS p, 1.96::DOUBLE ** 2 / last_30d AS k,
           (p + k / 2) / (1 + k) AS middle, sqrt(k * p * (1 - p) + k * k / 4) / (1 + k) AS reach
    FROM (SELECT tool, {RECENT_COUNTS}
          FROM (SELECT DISTINCT tool, repo_name, scraped_date FROM {MENTIONS}
                WHERE repo_name IS NOT NULL AND scraped_date >= {TODAY} - 30)
          GROUP BY tool)
)"""

MOMENTUM_MERGED_SPELLINGS = f"""
WITH keyed AS (
    SELECT *, regexp_replace({ascii_lower("tool")}, '[ _.-]', '', 'g') AS tool_key,
           count(*) OVER (PARTITION BY tool) AS uses
    FROM (SELECT row_no, scraped_date, unnest(tools) AS tool
          FROM (SELECT *, row_number() OVER () AS row_no FROM tech_signals))
    WHERE scraped_date >= {TODAY} - 90
)
SELECT tool_key, first(tool ORDER BY uses DESC, tool) AS tool, count(DISTINCT tool) AS spellings,
       count(DISTINCT row_no) AS appearances,
       count(DISTINCT row_no) FILTER (scraped_date >= {TODAY} - 7) AS last_7d,
       count(DISTINCT row_no) FILTER (scraped_date >= {TODAY} - 30) AS last_30d,
       {MOMENTUM_SCORE} AS momentum_score
FROM keyed WHERE tool_key <> '' GROUP BY tool_key"""

CONFIDENT_REPO_MOMENTUM = f"""
SELECT tool, count(*) AS sightings, count(DISTINCT repo_name) AS repos, {RECENT_COUNTS},
       {MOMENTUM_SCORE} AS momentum_score
FROM (SELECT DISTINCT tool, repo_name, scraped_date FROM {MENTIONS}
      WHERE scraped_date >= {TODAY} - 90 AND repo_name IS NOT NULL AND confidence BETWEEN 0.75 AND 1)
GROUP BY tool"""

TOPIC_MOMENTUM = f"""
SELECT topic, count(*) AS appearances, count(DISTINCT repo_name) AS repos, {RECENT_COUNTS},
       {MOMENTUM_SCORE} AS momentum_score
FROM (SELECT *, unnest(topics) AS topic FROM {RECORDS})
WHERE topic IS NOT NULL AND scraped_date >= {TODAY} - 90 GROUP BY topic"""

LANGUAGE_MOMENTUM = f"""
SELECT language, count(*) AS appearances, count(DISTINCT repo_name) AS repos, {RECENT_COUNTS},
       {MOMENTUM_SCORE} AS momentum_score
FROM tech_signals WHERE language <> '' AND scraped_date >= {TODAY} - 90 GROUP BY language"""

NEW_TOOLS = f"""
SELECT tool, first_seen, min(repo_name) FILTER (scraped_date = first_seen) AS first_repo,
       count(*) AS appearances, count(DISTINCT repo_name) AS repos
FROM (SELECT *, min(scraped_date) OVER (PARTITION BY tool) AS first_seen
      FROM {MENTIONS} WHERE scraped_date IS NOT NULL)
WHERE first_seen >= {TODAY} - 7 GROUP BY tool, first_seen"""

MENTION_BURSTS = f"""
WITH counted AS (SELECT tool, scraped_date, count(*) AS appearances FROM {MENTIONS} GROUP BY ALL),
based AS (
    SELECT *,
           (SELECT count(*) FROM {STORED_DAYS} d
            WHERE c.scraped_date - d.scraped_date BETWEEN 1 AND 28) AS base_days,
           (SELECT coalesce(sum(b.appearances), 0) FROM counted b
            WHERE b.tool = c.tool AND c.scraped_date - b.scraped_date BETWEEN 1 AND 28) AS base
    FROM counted c WHERE appearances >= 5
)
SELECT tool, scraped_date, appearances, base::DOUBLE / base_days AS baseline
FROM based WHERE base_days >= 14 AND appearances * base_days >= 3 * base"""

LANGUAGE_WEEKLY_SHARE = """
WITH shares AS (
    SELECT date_trunc('week', scraped_date)::DATE AS week_start, category,
           coalesce(nullif(language, ''), '(unknown)') AS language, count(*) AS signals,
           signals / sum(signals) OVER (PARTITION BY week_start, category)::DOUBLE AS share
    FROM tech_signals WHERE scraped_date IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, (SELECT max(CASE WHEN p.language = s.language THEN p.share ELSE 0 END) FROM shares p
           WHERE p.category = s.category AND p.week_start = s.week_start - 7) AS previous_share
FROM shares s"""

PUBLISH_DASHBOARD_TABLES = f"""
WITH scored AS (FROM {momentum(30)}),
drilldown AS (
    SELECT row_number() OVER (ORDER BY {MOMENTUM_ORDER})::INT AS place, *
    FROM scored WHERE category = (SELECT min(category) FROM scored)
)
SELECT panel, place, tool, category, maturity, scraped_date, momentum_score, appearances FROM (
    SELECT 'radar' AS panel, * FROM ({_radar_matrix_sql(0)})
    UNION ALL BY NAME SELECT 'rising' AS panel, * FROM ({RISING_TOOLS})
    UNION ALL BY NAME
        SELECT 'categories' AS panel, category, row_number() OVER (ORDER BY category)::INT AS place
        FROM scored WHERE category IS NOT NULL GROUP BY category
    UNION ALL BY NAME SELECT 'drilldown' AS panel, * FROM drilldown
    UNION ALL BY NAME
        SELECT 'series' AS panel, tool, scraped_date, count(*) AS appearances FROM {MENTIONS}
        WHERE tool = (SELECT tool FROM drilldown WHERE place = 1) AND scraped_date >= {TODAY} - 30
        GROUP BY tool, scraped_date
    UNION ALL BY NAME SELECT 'first_day' AS panel, min(scraped_date) AS scraped_date FROM tech_signals
    UNION ALL BY NAME SELECT 'last_day' AS panel, max(scraped_date) AS scraped_date FROM tech_signals
)"""
