"""DuckDB reference SQL for the repository queries."""

from stacktide.plans.shared_sql import STORED_DAYS, TIER_LIST, TODAY, array_join
from stacktide.plans.store_sql import REPLACED_STORE

DAILY_STARS = """(
    SELECT repo_name, scraped_date, coalesce(max(stars_today), 0) AS stars FROM tech_signals
    WHERE repo_name IS NOT NULL AND scraped_date IS NOT NULL GROUP BY ALL)"""

RECENT_TOP_REPOS = f"""
SELECT row_number() OVER (ORDER BY stars_total DESC NULLS LAST, repo_name)::INT AS place,
       repo_name, created, stars_total
FROM repo_catalog WHERE created > {TODAY} - 7 QUALIFY place <= 25"""

RECENT_TOP_REPOS_BY_DAY = f"""
SELECT as_of, language,
       row_number() OVER (PARTITION BY as_of, language
                          ORDER BY stars_total DESC NULLS LAST, repo_name)::INT AS place,
       repo_name, stars_total
FROM (SELECT created + unnest(range(7))::INT AS as_of, repo_name, stars_total,
             coalesce(nullif(language, ''), '(unknown)') AS language FROM repo_catalog)
WHERE as_of BETWEEN DATE '2024-01-01' AND {TODAY} QUALIFY place <= 25"""

UPSERT_REPO_CATALOG = f"""
WITH newest AS (
    SELECT DISTINCT ON (repo_name) * FROM raw_repos WHERE repo_name <> ''
    ORDER BY scraped_date DESC, arrived_at DESC, record_id DESC
), merged AS (
    SELECT c.*, 'kept' AS action FROM repo_catalog c
    ANTI JOIN newest n ON c.repo_name = n.repo_name AND n.scraped_date > c.checked_on
    UNION ALL
    SELECT repo_name, NULL, stars_total, language, description, topics, scraped_date, 'inserted'
    FROM newest ANTI JOIN repo_catalog USING (repo_name)
    UNION ALL
    SELECT repo_name, created, if(n.stars_total >= 1, n.stars_total, c.stars_total),
           coalesce(nullif(n.language, ''), c.language),
           coalesce(nullif(n.description, ''), c.description),
           if(len(n.topics) > 0, n.topics, c.topics), scraped_date, 'updated'
    FROM repo_catalog c JOIN newest n USING (repo_name) WHERE scraped_date > checked_on
)
SELECT * REPLACE ({array_join("topics")} AS topics) FROM merged"""

REPO_TRENDING_STREAKS = f"""
SELECT repo_name, min(scraped_date) AS first_day, max(scraped_date) AS last_day, count(*) AS days,
       sum(stars)::BIGINT AS stars
FROM (SELECT *, day_no - row_number() OVER (PARTITION BY repo_name ORDER BY scraped_date) AS streak
      FROM {DAILY_STARS}
      JOIN (SELECT *, rank() OVER (ORDER BY scraped_date) AS day_no FROM {STORED_DAYS})
      USING (scraped_date))
GROUP BY repo_name, streak"""


def _label_history_sql(signals: str) -> str:
    return f"""
    WITH daily AS (
        SELECT repo_name, scraped_date, category, maturity FROM {signals}
        WHERE repo_name IS NOT NULL AND scraped_date IS NOT NULL
          AND category IS NOT NULL AND maturity IS NOT NULL
        GROUP BY repo_name, scraped_date, category, maturity
        QUALIFY row_number() OVER (PARTITION BY repo_name, scraped_date
                                   ORDER BY count(*) DESC, category, maturity) = 1
    ), changes AS (
        FROM daily WINDOW days AS (PARTITION BY repo_name ORDER BY scraped_date)
        QUALIFY category IS DISTINCT FROM lag(category) OVER days
             OR maturity IS DISTINCT FROM lag(maturity) OVER days
    )
    SELECT repo_name, (row_number() OVER days)::INT AS version, category, maturity,
           scraped_date AS valid_from, lead(scraped_date) OVER days AS valid_to
    FROM changes WINDOW days AS (PARTITION BY repo_name ORDER BY scraped_date)"""


REPO_LABEL_HISTORY = _label_history_sql("tech_signals")

CORRECT_LABEL_HISTORY = _label_history_sql(REPLACED_STORE)

MATURITY_TRANSITIONS = f"""
WITH daily AS (
    SELECT repo_name, scraped_date, maturity AS to_tier FROM tech_signals
    WHERE repo_name IS NOT NULL AND scraped_date IS NOT NULL AND maturity IN {TIER_LIST}
    GROUP BY repo_name, scraped_date, maturity
    QUALIFY row_number() OVER (PARTITION BY repo_name, scraped_date
                               ORDER BY count(*) DESC, maturity) = 1
)
SELECT from_tier, to_tier, count(*) AS transitions, count(DISTINCT repo_name) AS repos,
       transitions / sum(transitions) OVER (PARTITION BY from_tier)::DOUBLE AS share
FROM (SELECT *, lag(to_tier) OVER (PARTITION BY repo_name ORDER BY scraped_date) AS from_tier
      FROM daily)
WHERE from_tier IS NOT NULL GROUP BY from_tier, to_tier"""

REPO_STAR_GROWTH = """
SELECT *, lag(scraped_date) OVER days AS previous_date,
       (stars_total - lag(stars_total) OVER days) / (scraped_date - previous_date) AS gain_per_day
FROM (SELECT repo_name, scraped_date, max(stars_total) AS stars_total, max(stars_today) AS stars_today
      FROM raw_repos WHERE repo_name <> '' AND stars_total > 0 GROUP BY ALL)
WINDOW days AS (PARTITION BY repo_name ORDER BY scraped_date)"""

OWNER_LEADERBOARD = f"""
SELECT row_number() OVER (ORDER BY stars DESC, owner)::INT AS place, *
FROM (SELECT split_part(repo_name, '/', 1) AS owner, count(DISTINCT repo_name) AS repos,
             count(*) AS repo_days, sum(stars)::BIGINT AS stars
      FROM {DAILY_STARS}
      WHERE scraped_date >= {TODAY} - 30 AND contains(repo_name, '/') AND owner <> '' GROUP BY owner)
QUALIFY place <= 100"""

TIME_TO_TREND = """
SELECT date_trunc('week', created)::DATE AS cohort_week, count(*) AS repos, count(delay) AS trended,
       count(*) FILTER (delay <= 7) AS within_7d, median(delay::DOUBLE) AS median_days
FROM (SELECT created, (SELECT min(scraped_date) FROM tech_signals s
                       WHERE s.repo_name = c.repo_name AND scraped_date >= created) - created AS delay
      FROM repo_catalog c WHERE created IS NOT NULL)
GROUP BY cohort_week"""
