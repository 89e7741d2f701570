"""DuckDB reference SQL for the snapshot and load queries."""

from stacktide.plans.labelling_sql import (
    with_keyword_labels,
    with_replayed_labels,
    with_fallback_tools,
)
from stacktide.plans.shared_sql import (
    CATEGORY_LIST,
    STORED_DAYS,
    TIER_LIST,
    flatten_signals,
    array_join,
    json_document,
    json_is_null_or_missing,
    json_string,
    json_string_array,
    json_integer,
)

FILES = rf"""(
    SELECT *, try_cast(regexp_extract(file_name, '^(\d{{4}}-\d\d-\d\d)\.json$', 1) AS DATE)
                  AS scraped_date,
           {json_document("content")} AS document,
           CASE WHEN row_number() OVER (PARTITION BY feed_id, file_name
                                        ORDER BY arrived_at DESC, file_id DESC) > 1 THEN 'superseded'
                WHEN scraped_date IS NULL THEN 'bad_name'
                WHEN json_type(document) IS DISTINCT FROM 'ARRAY' THEN 'bad_content'
                ELSE 'ok' END AS status
    FROM snapshot_files)"""

SNAPSHOT_DAYS = (
    f"(SELECT DISTINCT scraped_date FROM {FILES} WHERE scraped_date IS NOT NULL)"
)

ELEMENTS = f"""(
    SELECT file_id, feed_id, scraped_date, unnest(range(len(items)))::INT AS pos, unnest(items) AS item
    FROM (SELECT *, json_extract(document, '$[*]') AS items FROM {FILES} WHERE status = 'ok'))"""

VALIDATED_RECORDS = f"""(
    SELECT * EXCLUDE (item),
           CASE WHEN json_type(item) IS DISTINCT FROM 'OBJECT' THEN 'record'
                WHEN repo_name IS NULL THEN 'repo_name'
                WHEN description IS NULL AND NOT {json_is_null_or_missing("item", "description")}
                    THEN 'description'
                WHEN language IS NULL AND NOT {json_is_null_or_missing("item", "language")} THEN 'language'
                WHEN stars_today IS NULL THEN 'stars_today'
                WHEN stars_total IS NULL AND NOT {json_is_null_or_missing("item", "stars_total")}
                    THEN 'stars_total'
                WHEN topics IS NULL THEN 'topics'
                WHEN url IS NULL AND NOT {json_is_null_or_missing("item", "url")} THEN 'url'
                WHEN readme_snippet IS NULL THEN 'readme_snippet' END AS fault
    FROM (
        SELECT *, {json_string("item", "repo_name")} AS repo_name,
               {json_string("item", "description")} AS description,
               {json_string("item", "language")} AS language,
               if(json_exists(item, '$.stars_today'),
                  {json_integer("item", "stars_today", "INT")}, 0) AS stars_today,
               {json_integer("item", "stars_total", "BIGINT")} AS stars_total,
               if(json_exists(item, '$.topics'), {json_string_array("item", "topics")}, []) AS topics,
               {json_string("item", "url")} AS url,
               if(json_exists(item, '$.readme_snippet'), {json_string("item", "readme_snippet")}, '')
                   AS readme_snippet
        FROM {ELEMENTS}))"""

VALID_RECORDS = f"(FROM {VALIDATED_RECORDS} WHERE fault IS NULL)"

IS_ALLOWED_LABEL = f"category IN {CATEGORY_LIST} AND maturity IN {TIER_LIST}"

KEYWORD_SIGNALS = with_fallback_tools(
    f"(FROM {with_keyword_labels(VALID_RECORDS)} WHERE {IS_ALLOWED_LABEL})"
)

EXTRACT_WITH_REPLY_SCHEMA = flatten_signals(
    with_fallback_tools(
        f"(FROM {with_keyword_labels(VALID_RECORDS, IS_ALLOWED_LABEL)} WHERE {IS_ALLOWED_LABEL})"
    )
)


def _store_after_load_sql(date_predicate: str, signals: str = KEYWORD_SIGNALS) -> str:
    """Build SQL for the store after `signals` overwrites the snapshot days matching `date_predicate`."""
    return f"""
    WITH loaded AS (FROM {SNAPSHOT_DAYS} WHERE {date_predicate})
    {flatten_signals("tech_signals")} ANTI JOIN loaded USING (scraped_date)
    UNION ALL {flatten_signals(signals)} SEMI JOIN loaded USING (scraped_date)"""


SNAPSHOT_DATES = (
    f"SELECT file_id, feed_id, scraped_date FROM {FILES} WHERE scraped_date IS NOT NULL"
)

SNAPSHOT_FILE_INVENTORY = f"""
SELECT file_id, feed_id, scraped_date, status,
       CASE WHEN status = 'ok' THEN json_array_length(document)::INT END AS elements
FROM {FILES}"""

LIST_SNAPSHOT_FOLDER = rf"""
SELECT feed_id, file_name, md5(content) AS md5 FROM {FILES}
WHERE status <> 'superseded' AND content <> ''
  AND regexp_full_match(file_name, '[A-Za-z0-9][\w .-]{{0,194}}\.json')"""

READ_SNAPSHOT_FOLDER = f"""
SELECT feed_id, scraped_date, pos, {json_string("item", "repo_name")} AS repo_name,
       {json_string("item", "description")} AS description,
       {json_string("item", "readme_snippet")} AS readme_snippet
FROM {ELEMENTS}"""

VALIDATE_RAW_RECORDS = f"""
SELECT file_id, pos, scraped_date, fault, repo_name, description, language, stars_today, stars_total,
       {array_join("topics")} AS topics, url, readme_snippet
FROM {VALID_RECORDS}
UNION ALL BY NAME
SELECT file_id, pos, scraped_date, fault FROM {VALIDATED_RECORDS} WHERE fault IS NOT NULL"""

REJECTED_INPUT = f"""
SELECT feed_id, fault, count(*) AS rejected, min(scraped_date) AS first_day
FROM (SELECT feed_id, scraped_date, fault FROM {VALIDATED_RECORDS} WHERE fault IS NOT NULL
      UNION ALL SELECT feed_id, scraped_date, 'file' FROM {FILES} WHERE status = 'bad_content')
GROUP BY ALL"""

PENDING_DAYS = f"""
SELECT scraped_date, count(DISTINCT feed_id) AS feeds, min(arrived_at) AS waiting_since
FROM {FILES} WHERE scraped_date IS NOT NULL AND scraped_date NOT IN {STORED_DAYS} GROUP BY ALL"""

EXTRACT_NEW_DAYS = _store_after_load_sql(f"scraped_date NOT IN {STORED_DAYS}")

EXTRACT_FORCE_ALL_DAYS = _store_after_load_sql(
    "true", with_fallback_tools(with_replayed_labels(VALID_RECORDS, "cloud_a"))
)

EXTRACT_ONE_DAY = _store_after_load_sql(
    f"""scraped_date = DATE '2024-04-20'
        OR scraped_date IN (DATE '2024-04-21', DATE '2024-04-05') AND scraped_date NOT IN {STORED_DAYS}"""
)

EXTRACT_UNTIL_BAD_DAY = f"""
WITH pending AS (FROM {SNAPSHOT_DAYS} WHERE scraped_date NOT IN {STORED_DAYS}),
first_bad AS (
    SELECT min(scraped_date) FROM pending
    WHERE scraped_date IN (SELECT scraped_date FROM {FILES} WHERE status = 'bad_content'
                           UNION SELECT scraped_date FROM {VALIDATED_RECORDS} WHERE fault IS NOT NULL)
)
SELECT scraped_date,
       CASE WHEN scraped_date = (FROM first_bad) THEN 'stopped'
            WHEN scraped_date > (FROM first_bad) THEN 'not_reached' ELSE 'loaded' END AS outcome,
       if(scraped_date >= (FROM first_bad), 0, coalesce(signals, 0)) AS stored_rows
FROM pending
LEFT JOIN (SELECT scraped_date, count(*) AS signals FROM {KEYWORD_SIGNALS} GROUP BY ALL)
USING (scraped_date)"""

EXTRACT_RESUME_AFTER_STOP = f"""
SELECT scraped_date, coalesce(valid, 0) AS records, coalesce(invalid, 0) AS quarantined,
       records - coalesce(signals, 0) AS failures, coalesce(signals, 0) AS stored_rows,
       coalesce(named, 0)::BIGINT AS mentions
FROM {SNAPSHOT_DAYS}
LEFT JOIN (SELECT scraped_date, count(*) - count(fault) AS valid, count(fault) AS invalid
           FROM {VALIDATED_RECORDS} GROUP BY ALL) USING (scraped_date)
LEFT JOIN (SELECT scraped_date, count(*) AS signals, sum(len(tools)) AS named
           FROM {KEYWORD_SIGNALS} GROUP BY ALL) USING (scraped_date)"""

INCREMENTAL_LOAD_REPORT = f"""
SELECT scraped_date, records, bad_files, quarantined, failures, stored_rows AS rows_written
FROM ({EXTRACT_RESUME_AFTER_STOP})
JOIN (SELECT scraped_date, count(*) FILTER (status = 'bad_content') AS bad_files
      FROM {FILES} GROUP BY ALL) USING (scraped_date)
WHERE scraped_date NOT IN {STORED_DAYS}"""
