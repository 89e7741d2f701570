"""DuckDB SQL fragments shared by the reference query modules."""

TODAY = "DATE '2024-04-29'"
CATEGORY_LIST = "('AI/ML', 'Data', 'DevOps', 'Web', 'Security', 'Mobile', 'Other')"
TIER_LIST = "('emerging', 'growing', 'mainstream', 'declining')"

MENTIONS = (
    "(FROM (SELECT *, unnest(tools) AS tool FROM tech_signals) WHERE tool IS NOT NULL)"
)
RECORDS = "(SELECT DISTINCT ON (record_id) * FROM raw_repos)"
STORED_DAYS = (
    "(SELECT DISTINCT scraped_date FROM tech_signals WHERE scraped_date IS NOT NULL)"
)

RECENT_COUNTS = f"""
    count(*) FILTER (scraped_date >= {TODAY} - 7) AS last_7d,
    count(*) FILTER (scraped_date >= {TODAY} - 30) AS last_30d"""
MOMENTUM_SCORE = "round(last_7d::DOUBLE * 43 / 10 / nullif(last_30d, 0) * 100) / 100"


def array_join(items: str, separator: str = "|") -> str:
    """Build SQL that joins a list's non-null elements into a string; null only if the list is null."""
    joined = f"array_to_string(list_filter({items}, lambda item: item IS NOT NULL), '{separator}')"
    return f"CASE WHEN {items} IS NOT NULL THEN coalesce({joined}, '') END"


def ascii_lower(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def flatten_signals(signals: str) -> str:
    return f"""
    SELECT scraped_date, repo_name, stars_today, language, category, {array_join("tools")} AS tools,
           maturity, confidence::FLOAT AS confidence, use_case
    FROM {signals}"""


def json_document(text: str) -> str:
    """Build SQL that returns `text` if it is strict JSON, else null.

    DuckDB's `json_valid` alone would accept NaN and trailing commas.
    """
    without_strings = rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '0', 'g')"""
    has_nonstandard_syntax = (
        rf"regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf')"
    )
    return (
        f"CASE WHEN json_valid({text}) AND NOT {has_nonstandard_syntax} THEN {text} END"
    )


def json_string(document: str, key: str) -> str:
    return f"CASE WHEN json_type({document}, '$.{key}') = 'VARCHAR' THEN {document} ->> '$.{key}' END"


def json_string_array(document: str, key: str) -> str:
    """Build SQL that returns the value of `key` if it is an array of strings, else null."""
    non_string_types = f"list_filter(json_type({document}, '$.{key}[*]'), lambda kind: kind <> 'VARCHAR')"
    return f"""CASE WHEN json_type({document}, '$.{key}') = 'ARRAY' AND len({non_string_types}) = 0
                    THEN {document} ->> '$.{key}[*]' END"""


def json_integer(document: str, key: str, sql_type: str) -> str:
    text = f"({document} ->> '$.{key}')"
    return rf"try_cast(regexp_extract({text}, '^\s*([+-]?\d+)(\.0+)?\s*$', 1) AS {sql_type})"


def json_is_null_or_missing(document: str, key: str) -> str:
    return f"coalesce(json_type({document}, '$.{key}'), 'NULL') = 'NULL'"


def momentum(
    window_days: int, signals: str = "tech_signals", as_of: str = TODAY
) -> str:
    """Build a parenthesized subquery that computes the momentum table from `signals`."""
    return f"""(
    WITH in_window AS (
        SELECT *, count(*) OVER (PARTITION BY tool, category, maturity) AS votes
        FROM (SELECT *, unnest(tools) AS tool FROM {signals})
        WHERE tool IS NOT NULL AND scraped_date >= {as_of} - {window_days}
    )
    SELECT tool, category,
           first(maturity ORDER BY maturity IS NULL, votes DESC, maturity) AS maturity,
           count(*) AS appearances,
           round(sum(stars_today)::DOUBLE / count(stars_today) * 10) / 10 AS avg_daily_stars,
           count(*) FILTER (scraped_date >= {as_of} - 7) AS last_7d,
           count(*) FILTER (scraped_date >= {as_of} - 30) AS last_30d,
           {MOMENTUM_SCORE} AS momentum_score
    FROM in_window GROUP BY tool, category)"""
