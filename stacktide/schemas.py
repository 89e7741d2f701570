"""Allowed label values and input table schemas."""

CATEGORIES = ("AI/ML", "Data", "DevOps", "Web", "Security", "Mobile", "Other")
MATURITY_TIERS = ("emerging", "growing", "mainstream", "declining")

# A listing is one trending list (a feed) on one day.
LISTING_KEY = ["feed_id", "scraped_date"]
# Lookups and model replies are keyed by date and repository, regardless of feed.
REPO_DAY_KEY = ["scraped_date", "repo_name"]

RECORD_FIELDS = (
    "repo_name",
    "description",
    "language",
    "stars_today",
    "stars_total",
    "topics",
    "url",
    "readme_snippet",
)
RECORD_SCHEMA = (
    "repo_name string, description string, language string, stars_today int, "
    "stars_total bigint, topics array<string>, url string, readme_snippet string"
)

LABEL_FIELDS = ("tools", "category", "maturity", "confidence", "use_case")
# JSON Schema of a valid reply, for models that support structured output.
REPLY_SCHEMA = {
    "type": "object",
    "properties": {
        "tools": {"type": "array", "items": {"type": "string"}},
        "category": {"type": "string", "enum": list(CATEGORIES)},
        "maturity": {"type": "string", "enum": list(MATURITY_TIERS)},
        "confidence": {"type": "number", "minimum": 0, "maximum": 1},
        "use_case": {"type": "string"},
    },
    "required": ["category", "maturity", "confidence", "use_case"],
    "additionalProperties": False,
}

SIGNAL_FIELDS = (
    "scraped_date",
    "repo_name",
    "stars_today",
    "language",
    "category",
    "tools",
    "maturity",
    "confidence",
    "use_case",
)
SIGNALS_SCHEMA = (
    "scraped_date date, repo_name string, stars_today int, language string, category string, "
    "tools array<string>, maturity string, confidence float, use_case string"
)

LISTING_CAPTURES_SCHEMA = (
    "capture_id bigint, feed_id bigint, scraped_date date, fetched_at timestamp_ntz, "
    "status int, body string"
)
LOOKUP_CAPTURES_SCHEMA = (
    "capture_id bigint, scraped_date date, repo_name string, fetched_at timestamp_ntz, "
    "status int, body string"
)

TABLE_SCHEMAS = {
    "tech_signals": SIGNALS_SCHEMA,
    "trending_pages": LISTING_CAPTURES_SCHEMA,
    "search_results": LISTING_CAPTURES_SCHEMA,
    "topic_payloads": LOOKUP_CAPTURES_SCHEMA,
    "readme_payloads": LOOKUP_CAPTURES_SCHEMA,
    "snapshot_files": (
        "file_id bigint, feed_id bigint, file_name string, arrived_at timestamp_ntz, content string"
    ),
    "raw_repos": (
        f"record_id bigint, feed_id bigint, scraped_date date, pos int, {RECORD_SCHEMA}, "
        "arrived_at timestamp_ntz"
    ),
    "model_replies": (
        "reply_id bigint, scraped_date date, repo_name string, provider string, "
        "replied_at timestamp_ntz, latency_ms int, reply string, call_error string"
    ),
    "signal_batches": (
        "batch_id bigint, scraped_date date, run_no int, arrived_at timestamp_ntz, "
        "signals array<struct<repo_name string, stars_today int, language string, "
        "category string, tools array<string>, maturity string, confidence double, "
        "use_case string>>"
    ),
    "repo_catalog": (
        "repo_name string, created date, stars_total bigint, language string, "
        "description string, topics array<string>, checked_on date"
    ),
    "keyword_rules": "keyword string, priority int, tool string, category string, maturity string",
}
