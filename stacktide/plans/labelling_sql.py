"""DuckDB SQL reference implementations of the labelling queries."""

from stacktide.operators.prompts import SYSTEM_PROMPT
from stacktide.plans.shared_sql import (
    CATEGORY_LIST,
    RECORDS,
    TIER_LIST,
    ascii_lower,
    array_join,
    json_document,
    json_string,
    json_string_array,
)

FLAT_LABEL_COLUMNS = (
    f"{array_join('tools')} AS tools, category, maturity, confidence, use_case"
)
NON_NULL_TOPICS = "list_filter(topics, lambda topic: topic IS NOT NULL)"

PROMPT = f"""concat_ws(chr(10),
    'Name: ' || repo_name,
    'Description: ' || coalesce(nullif(description, ''), '(none)'),
    'Language: ' || coalesce(nullif(language, ''), '(unknown)'),
    'Topics: ' || if(len({NON_NULL_TOPICS}) > 0, {array_join("topics", ", ")}, '(none)'),
    'README (first 800 chars):',
    coalesce(nullif(readme_snippet, ''), '(no README)'))"""

VALIDATED_REPLIES = rf"""(
    SELECT *, CASE WHEN reply IS NULL THEN 'no_reply'
                   WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                   WHEN tools IS NULL THEN 'tools'
                   WHEN (category IN {CATEGORY_LIST}) IS NOT TRUE THEN 'category'
                   WHEN (maturity IN {TIER_LIST}) IS NOT TRUE THEN 'maturity'
                   WHEN (confidence BETWEEN 0 AND 1) IS NOT TRUE THEN 'confidence'
                   WHEN use_case IS NULL THEN 'use_case' END AS fault
    FROM (
        SELECT *,
               if(json_type(document, '$.tools') IS NULL, [], {json_string_array("document", "tools")})
                   AS tools,
               {json_string("document", "category")} AS category,
               {json_string("document", "maturity")} AS maturity,
               try_cast(regexp_extract(document ->> '$.confidence', '^[-+.\deE]+$') AS DOUBLE)
                   AS confidence,
               {json_string("document", "use_case")} AS use_case
        FROM (SELECT DISTINCT *, {json_document("reply")} AS document FROM model_replies)))"""

VALID_LATEST_REPLIES = f"""(
    FROM (SELECT DISTINCT ON (scraped_date, repo_name, provider) * FROM {VALIDATED_REPLIES}
          ORDER BY replied_at DESC, reply_id DESC)
    WHERE fault IS NULL)"""


def with_keyword_labels(records: str, rule_filter: str = "true") -> str:
    """Build a subquery labelling `records` by the first matching keyword rule that passes `rule_filter`.

    Records that match no keyword are flagged as `failed`.
    """
    return f"""(
    WITH prompted AS MATERIALIZED (SELECT *, {PROMPT} AS prompt FROM {records}),
    words AS (
        SELECT DISTINCT md5(prompt) AS digest,
               lower(unnest(regexp_extract_all(prompt, '[A-Za-z0-9]+'))) AS keyword
        FROM (SELECT DISTINCT prompt FROM prompted)
    ), answers AS (
        SELECT digest, list_sort(list_distinct(list(tool))) AS tools,
               first(category ORDER BY priority, keyword) FILTER ({rule_filter}) AS category,
               first(maturity ORDER BY priority, keyword) FILTER ({rule_filter}) AS maturity,
               least(count(*) / 8, 1) AS confidence,
               first(keyword ORDER BY priority, keyword) FILTER ({rule_filter}) AS use_case
        FROM words JOIN keyword_rules USING (keyword) GROUP BY digest
    )
    SELECT *, digest IS NULL AS failed FROM prompted LEFT JOIN answers ON digest = md5(prompt))"""


def with_replayed_labels(records: str, provider: str) -> str:
    """Build a subquery of the `records` whose latest reply from `provider` is valid, with its label."""
    return f"""(
    FROM {records} JOIN (SELECT * EXCLUDE (fault) FROM {VALID_LATEST_REPLIES} WHERE provider = '{provider}')
    USING (scraped_date, repo_name))"""


def with_fallback_tools(labelled: str) -> str:
    return f"""(
    SELECT * REPLACE (CASE tools_from WHEN 'model' THEN tools WHEN 'language' THEN [language]
                           WHEN 'topics' THEN {NON_NULL_TOPICS}[:3]
                           ELSE [regexp_extract(repo_name, '[^/]*$')] END AS tools)
    FROM (SELECT *, CASE WHEN len(tools) > 0 THEN 'model' WHEN language <> '' THEN 'language'
                         WHEN len({NON_NULL_TOPICS}) > 0 THEN 'topics' ELSE 'name' END AS tools_from
          FROM {labelled}))"""


LOCAL_SIGNALS = with_fallback_tools(with_replayed_labels(RECORDS, "local"))

BUILD_PROMPTS = f"SELECT record_id, $${SYSTEM_PROMPT}$$ AS instruction, {PROMPT} AS prompt FROM {RECORDS}"

LABEL_WITH_MODEL = f"SELECT record_id, failed, {FLAT_LABEL_COLUMNS} FROM {with_keyword_labels(RECORDS)}"

LABEL_WITH_PROMPT_CACHE = f"""
SELECT record_id,
       first(record_id) OVER (PARTITION BY prompt ORDER BY scraped_date, record_id) AS asked_for,
       asked_for <> record_id AS reused, failed, {FLAT_LABEL_COLUMNS}
FROM {with_keyword_labels(RECORDS)}"""

VALIDATE_MODEL_REPLIES = f"""
SELECT reply_id, fault, {FLAT_LABEL_COLUMNS} FROM {VALIDATED_REPLIES} WHERE fault IS NULL
UNION ALL BY NAME SELECT reply_id, fault FROM {VALIDATED_REPLIES} WHERE fault IS NOT NULL"""

REPLY_FAULTS = (
    f"SELECT provider, fault, count(*) AS replies FROM {VALIDATED_REPLIES} GROUP BY ALL"
)

ASSEMBLE_SIGNALS = f"""
SELECT record_id, scraped_date, repo_name, stars_today, language, category,
       {array_join("tools")} AS tools, maturity, confidence::FLOAT AS confidence, use_case, tools_from
FROM {LOCAL_SIGNALS}"""

FALLBACK_TOOLS = f"""
SELECT record_id, {array_join("tools")} AS tools, tools_from FROM {LOCAL_SIGNALS}
WHERE tools_from <> 'model'"""

ENRICHMENT_REPORT = f"""
SELECT if(grouping(scraped_date) = 1, 'run', 'day') AS scope, scraped_date,
       count(DISTINCT scraped_date) AS days, count(*) AS records, count(tools_from) AS signals,
       records - signals AS failures, count(*) FILTER (tools_from <> 'model') AS fallbacks
FROM {RECORDS} LEFT JOIN (SELECT record_id, tools_from FROM {LOCAL_SIGNALS}) USING (record_id)
GROUP BY ROLLUP (scraped_date)"""

PROVIDER_FAILOVER = f"""
SELECT DISTINCT ON (record_id) record_id, provider, {FLAT_LABEL_COLUMNS}
FROM {RECORDS}
LEFT JOIN (FROM {VALID_LATEST_REPLIES} WHERE provider IN ('local', 'cloud_a', 'cloud_b'))
USING (scraped_date, repo_name)
ORDER BY provider <> 'local', provider"""

PROVIDER_SCORECARD = f"""
SELECT provider, scraped_date, count(*) AS calls, count(*) FILTER (fault = 'no_reply') AS failed,
       count(*) FILTER (fault <> 'no_reply') AS invalid, count(*) FILTER (fault IS NULL) AS valid,
       count(*) FILTER (fault IS NULL AND len(tools) = 0) AS no_tools,
       avg(confidence) FILTER (fault IS NULL) AS mean_confidence,
       list(latency_ms ORDER BY latency_ms NULLS LAST)[(count(latency_ms) * 95 + 99) // 100]
           AS p95_latency_ms
FROM {VALIDATED_REPLIES} GROUP BY provider, scraped_date"""

PROVIDER_AGREEMENT = f"""
WITH latest_valid AS (
    SELECT DISTINCT ON (scraped_date, repo_name, provider) * FROM {VALIDATED_REPLIES}
    WHERE fault IS NULL ORDER BY replied_at DESC, reply_id DESC
)
SELECT a.provider AS provider_a, b.provider AS provider_b, count(*) AS compared,
       count(*) FILTER (a.category = b.category) / compared AS same_category,
       count(*) FILTER (a.maturity = b.maturity) / compared AS same_maturity,
       avg(if(len(a.tools || b.tools) = 0, 1,
              len(list_intersect(a.tools, b.tools)) / list_unique(a.tools || b.tools))) AS tool_overlap
FROM latest_valid a JOIN latest_valid b USING (scraped_date, repo_name)
WHERE a.provider < b.provider GROUP BY a.provider, b.provider"""

UNGROUNDED_TOOLS = f"""
WITH named AS (
    SELECT record_id, unnest(list_distinct(tools)) AS tool,
           [repo_name, description, language, readme_snippet] || topics AS texts
    FROM {LOCAL_SIGNALS} WHERE tools_from = 'model'
), judged AS (
    SELECT record_id, tool,
           bool_or(contains({ascii_lower("field")}, {ascii_lower("tool")})) AS grounded
    FROM (SELECT record_id, tool, unnest(texts) AS field FROM named) GROUP BY ALL
)
SELECT tool, count(*) AS records, count(*) FILTER (NOT grounded) AS ungrounded,
       min(record_id) FILTER (NOT grounded) AS example_record_id
FROM judged GROUP BY tool HAVING ungrounded > 0"""
