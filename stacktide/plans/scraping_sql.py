"""DuckDB reference SQL for the capture queries that need no HTML parsing or binary decoding."""

from stacktide.plans.shared_sql import (
    RECORDS,
    TODAY,
    array_join,
    json_document,
    json_string_array,
)

RANKED_RECORDS = f"""(
    SELECT *, row_number() OVER (PARTITION BY feed_id, scraped_date ORDER BY pos, record_id)::INT - 1
                  AS place
    FROM {RECORDS})"""

CAPTURE_HEALTH = """
SELECT endpoint, scraped_date, count(*) AS calls, count(*) FILTER (fine) AS ok,
       count(*) FILTER (status IS NULL) AS no_response,
       count(*) FILTER (status IN (403, 429)) AS rate_limited,
       count(*) FILTER (NOT fine AND status NOT IN (403, 429)) AS other_errors
FROM (SELECT 'page' AS endpoint, capture_id, scraped_date, status, status < 400 AS fine
      FROM trending_pages
      UNION SELECT 'search', capture_id, scraped_date, status, status < 400 FROM search_results
      UNION SELECT 'topics', capture_id, scraped_date, status, status = 200 FROM topic_payloads
      UNION SELECT 'readme', capture_id, scraped_date, status, status = 200 FROM readme_payloads)
GROUP BY ALL"""

ATTACH_TOPICS = f"""
WITH looked_up AS (
    SELECT scraped_date, repo_name,
           CASE WHEN status = 200 THEN {json_string_array("document", "names")} END AS found
    FROM (SELECT DISTINCT ON (scraped_date, repo_name) *, {json_document("body")} AS document
          FROM topic_payloads ORDER BY fetched_at DESC, capture_id DESC)
)
SELECT record_id, {array_join("if(len(topics) > 0, topics, coalesce(found, []))")} AS topics
FROM {RECORDS} LEFT JOIN looked_up USING (scraped_date, repo_name)"""

LISTING_TURNOVER = """
SELECT feed_id, scraped_date, previous_date, len(members) - stayed AS entered,
       len(earlier) - stayed AS dropped, stayed, stale
FROM (
    SELECT *, lag(scraped_date) OVER days AS previous_date, lag(members, 1, []) OVER days AS earlier,
           len(list_intersect(members, earlier)) AS stayed,
           starred IS NOT DISTINCT FROM lag(starred) OVER days AS stale
    FROM (SELECT feed_id, scraped_date, list(DISTINCT repo_name) AS members,
                 list_sort(list(DISTINCT stars_today || ' ' || repo_name)) AS starred
          FROM raw_repos GROUP BY ALL)
    WINDOW days AS (PARTITION BY feed_id ORDER BY scraped_date)
)"""

FIRST_N_PER_DAY = f"""
SELECT feed_id, scraped_date, place AS pos, record_id, repo_name FROM {RANKED_RECORDS}
WHERE place < 25"""

WRITE_DAILY_SNAPSHOTS = f"""
SELECT feed_id, scraped_date, place, repo_name, description, language, stars_today, stars_total,
       {array_join("topics")} AS topics, url, readme_snippet
FROM {RANKED_RECORDS} WHERE place < if(scraped_date = {TODAY} - 1, 5, 25)"""

EXPORT_SNAPSHOTS = f"""
SELECT feed_id, scraped_date, 'ok' AS status, count(*)::INT AS elements
FROM {RECORDS} GROUP BY feed_id, scraped_date"""
