"""Date expressions and filter predicates."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, regexp_extract, trunc

DATED_FILE_NAME = r"^(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})\.json\z"


def since(as_of: date, lookback_days: int) -> Column:
    """Check whether `scraped_date` is on or after `as_of` minus `lookback_days`, with no upper bound."""
    return col("scraped_date") >= lit(as_of - timedelta(lookback_days))


def is_in_date_range(start_date: date, end_date: date) -> Column:
    """Check whether `scraped_date` is between `start_date` and `end_date`, inclusive."""
    return col("scraped_date").between(lit(start_date), lit(end_date))


def is_in_dates(dates: Iterable[date], column: str = "scraped_date") -> Column:
    """Check whether `column` is one of `dates`."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return expr(f"`{column}` IN ({literals})") if literals else lit(False)


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date_col, "week")


def parse_snapshot_date(file_name: Column | str) -> Column:
    """Parse the date from a file name of the exact form `yyyy-MM-dd.json`; return null otherwise."""
    return regexp_extract(file_name, DATED_FILE_NAME, 1).try_cast("date")
