"""Default settings. Each can be overridden by an argument."""

LISTING_LIMIT = 25
SNIPPET_CHARS = 800
SITE_URL = "https://code.example"

WINDOW_DAYS = 90
DASHBOARD_WINDOW_DAYS = 30
MIN_MOMENTUM = 0.0
TOP_TOOLS = 20
