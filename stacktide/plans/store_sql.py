"""DuckDB SQL reference implementations of the signal store queries."""

from stacktide.plans.labelling_sql import VALIDATED_REPLIES, with_fallback_tools
from stacktide.plans.shared_sql import (
    CATEGORY_LIST,
    STORED_DAYS,
    TIER_LIST,
    TODAY,
    flatten_signals,
    array_join,
)

LATEST_RUN_SIGNALS = """(
    SELECT * REPLACE (coalesce(stars_today, 0) AS stars_today, coalesce(tools, []) AS tools,
                      coalesce(confidence, 0)::FLOAT AS confidence)
    FROM (SELECT scraped_date, entry.*
          FROM (SELECT scraped_date, unnest(signals) AS entry
                FROM (SELECT DISTINCT ON (batch_id) * FROM signal_batches
                      QUALIFY run_no = max(run_no) OVER (PARTITION BY scraped_date)))
          WHERE entry IS NOT NULL))"""

REPLACED_STORE = f"""(
    FROM tech_signals ANTI JOIN signal_batches USING (scraped_date)
    UNION ALL BY NAME FROM {LATEST_RUN_SIGNALS})"""

REPLACE_DAYS = flatten_signals(REPLACED_STORE)

CONFORM_SIGNALS = flatten_signals(LATEST_RUN_SIGNALS)


def _daily_summary_sql(signals_sql: str) -> str:
    return f"""(
    SELECT scraped_date, repo_name,
           first(category ORDER BY category IS NULL, category_votes DESC, category) AS category,
           first(maturity ORDER BY maturity IS NULL, maturity_votes DESC, maturity) AS maturity,
           list_sort(list_distinct(flatten(list(tools)))) AS tools
    FROM (SELECT *, count(*) OVER (PARTITION BY scraped_date, repo_name, category) AS category_votes,
                 count(*) OVER (PARTITION BY scraped_date, repo_name, maturity) AS maturity_votes
          FROM {signals_sql} SEMI JOIN signal_batches USING (scraped_date))
    GROUP BY scraped_date, repo_name)"""


def _tool_difference_sql(left_alias: str, right_alias: str) -> str:
    is_missing = f"NOT list_contains(coalesce({right_alias}.tools, []), tool)"
    return array_join(
        f"list_filter(coalesce({left_alias}.tools, []), lambda tool: {is_missing})"
    )


PREVIEW_RELABEL = f"""
SELECT coalesce(o.scraped_date, n.scraped_date) AS scraped_date,
       coalesce(o.repo_name, n.repo_name) AS repo_name,
       CASE WHEN o.scraped_date IS NULL THEN 'added' WHEN n.scraped_date IS NULL THEN 'lost'
            ELSE 'relabelled' END AS change,
       o.category AS old_category, n.category AS new_category,
       o.maturity AS old_maturity, n.maturity AS new_maturity,
       {_tool_difference_sql("n", "o")} AS tools_added, {_tool_difference_sql("o", "n")} AS tools_lost
FROM {_daily_summary_sql("tech_signals")} o FULL JOIN {_daily_summary_sql(LATEST_RUN_SIGNALS)} n
    ON o.scraped_date = n.scraped_date AND o.repo_name IS NOT DISTINCT FROM n.repo_name
WHERE o.tools IS DISTINCT FROM n.tools OR o.category IS DISTINCT FROM n.category
   OR o.maturity IS DISTINCT FROM n.maturity"""

LABELLED_MISSING_RECORDS = f"""(
    FROM (SELECT DISTINCT ON (scraped_date, repo_name) *
          FROM raw_repos ANTI JOIN tech_signals USING (scraped_date, repo_name)
          WHERE scraped_date IN {STORED_DAYS} ORDER BY record_id)
    JOIN (SELECT DISTINCT ON (scraped_date, repo_name) * FROM {VALIDATED_REPLIES}
          WHERE fault IS NULL ORDER BY replied_at DESC, reply_id DESC)
    USING (scraped_date, repo_name))"""

RETRY_MISSING_SIGNALS = flatten_signals(with_fallback_tools(LABELLED_MISSING_RECORDS))

SIGNAL_STORE_SUMMARY = """
SELECT 'after' AS stage, count(*) AS row_count, count(DISTINCT scraped_date) AS stored_days,
       min(scraped_date) AS first_day, max(scraped_date) AS last_day,
       coalesce(last_day - first_day + 1 - stored_days, 0) AS missing_days
FROM tech_signals
UNION ALL SELECT 'before', 0, 0, NULL, NULL, 0"""

READ_LAST_WEEK = f"{flatten_signals('tech_signals')} WHERE scraped_date BETWEEN {TODAY} - 6 AND {TODAY}"

DATE_BOUNDS = "SELECT min(scraped_date) AS first_day, max(scraped_date) AS last_day FROM tech_signals"

PROCESSED_DATES = f"FROM {STORED_DAYS}"

ROW_COUNT = "SELECT count(*) AS row_count FROM tech_signals"

AUDIT_SIGNAL_STORE = f"""
FROM (
    SELECT count(*) FILTER (scraped_date IS NULL) AS no_date,
           count(*) FILTER (scraped_date > {TODAY}) AS future_date,
           count(*) FILTER (coalesce(repo_name, '') = '') AS no_name,
           count(*) FILTER ((category IN {CATEGORY_LIST}) IS NOT TRUE) AS bad_category,
           count(*) FILTER ((maturity IN {TIER_LIST}) IS NOT TRUE) AS bad_maturity,
           count(*) FILTER ((confidence BETWEEN 0 AND 1) IS NOT TRUE) AS bad_confidence,
           count(*) FILTER (coalesce(len(tools), 0) = 0 OR list_count(tools) < len(tools))
               AS bad_tools,
           count(*) FILTER (use_case IS NULL) AS no_use_case,
           count(scraped_date || repo_name) - count(DISTINCT scraped_date || repo_name)
               AS repeated_key
    FROM tech_signals
) UNPIVOT (violations FOR rule IN (COLUMNS(*)))"""

MAINTAIN_DAILY_TOOL_COUNTS = f"""
SELECT scraped_date, tool, category, count(*) AS mentions,
       coalesce(sum(stars_today), 0)::BIGINT AS stars
FROM (SELECT *, unnest(tools) AS tool FROM {REPLACED_STORE})
WHERE scraped_date IS NOT NULL AND tool IS NOT NULL GROUP BY ALL"""

RECONCILE_DAY_COVERAGE = """
SELECT scraped_date,
       len(list_intersect(coalesce(listed, []), coalesce(kept, []))) AS in_both,
       coalesce(list_unique(listed), 0)::BIGINT - in_both AS only_raw,
       coalesce(list_unique(kept), 0)::BIGINT - in_both AS only_stored,
       CASE WHEN listed IS NULL THEN 'no_snapshot' WHEN kept IS NULL THEN 'pending'
            WHEN only_raw > 0 THEN 'partial' ELSE 'complete' END AS state
FROM (SELECT scraped_date, list(repo_name) AS listed FROM raw_repos GROUP BY ALL)
FULL JOIN (SELECT scraped_date, list(repo_name) AS kept FROM tech_signals
           WHERE scraped_date IS NOT NULL GROUP BY ALL) USING (scraped_date)"""
