"""DuckDB SQL reference queries for the final output of the streaming jobs."""

from stacktide.plans.labelling_sql import VALIDATED_REPLIES
from stacktide.plans.loading_sql import KEYWORD_SIGNALS
from stacktide.plans.shared_sql import RECORDS, TODAY, flatten_signals, momentum
from stacktide.plans.store_sql import LATEST_RUN_SIGNALS

STREAM_EXTRACT_SNAPSHOTS = flatten_signals(KEYWORD_SIGNALS)

STREAM_SNAPSHOT_FOLDER = STREAM_EXTRACT_SNAPSHOTS

STREAM_REPLACE_DAYS = flatten_signals(LATEST_RUN_SIGNALS)

STREAM_TOOL_MOMENTUM = f"FROM {momentum(90)}"

EARLY_SIGNALS = f"(FROM tech_signals WHERE scraped_date <= {TODAY} - 7 AND scraped_date <> {TODAY} - 13)"

STREAM_MOMENTUM_MOVING_TODAY = " UNION ALL ".join(
    f"SELECT {as_of} AS as_of, * FROM {momentum(90, signals_sql, as_of)}"
    for as_of, signals_sql in (
        (f"{TODAY} - 7", EARLY_SIGNALS),
        (TODAY, "tech_signals"),
        (f"{TODAY} + 1", "tech_signals"),
    )
)

STREAM_LOOKUP_ALERTS = """
SELECT endpoint, window_start, count(*) AS calls,
       count(*) FILTER (status IS NULL OR status IN (403, 429) OR status >= 500) AS blocked,
       calls >= 10 AND blocked * 4 >= calls AS alert
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(unnest([0, 15, 30, 45]))
                    AS window_start
      FROM (SELECT 'topics' AS endpoint, capture_id, fetched_at, status FROM topic_payloads
            UNION SELECT 'readme', capture_id, fetched_at, status FROM readme_payloads))
GROUP BY endpoint, window_start"""

STREAM_REPO_SPELLS = f"""
WITH gaps AS (
    SELECT *, scraped_date - lag(scraped_date) OVER (PARTITION BY repo_name ORDER BY scraped_date)
                  AS gap
    FROM {RECORDS} WHERE repo_name <> ''
)
SELECT repo_name, min(scraped_date) AS first_day, max(scraped_date) AS last_day,
       count(DISTINCT scraped_date) AS days, count(*) AS records, max(stars_today) AS peak_stars,
       min(pos) AS best_pos
FROM (SELECT *, count(*) FILTER (gap > 2) OVER (PARTITION BY repo_name ORDER BY scraped_date) AS spell
      FROM gaps)
GROUP BY repo_name, spell"""

STREAM_MATCH_REPLIES = f"""
SELECT DISTINCT ON (record_id) record_id, reply_id, category,
       (epoch_us(replied_at) - epoch_us(arrived_at)) // 1000000 AS wait_seconds
FROM {RECORDS} r
LEFT JOIN (FROM {VALIDATED_REPLIES} WHERE provider = 'local' AND fault IS NULL) a
    ON r.scraped_date = a.scraped_date AND r.repo_name = a.repo_name
   AND replied_at BETWEEN arrived_at AND arrived_at + INTERVAL 48 HOUR
ORDER BY replied_at, reply_id"""
