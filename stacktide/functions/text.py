"""Column expressions for cleaning scraped text."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat,
    is_valid_utf8,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    translate,
    try_to_binary,
    when,
    zeroifnull,
)

from stacktide.functions.binding import let

UNKNOWN_LANGUAGE = "(unknown)"

COUNT_PATTERN = r"(?U)([0-9.]+)\s*([kKmM]?)"

REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"
ESCAPE = "\N{ESCAPE}"


def parse_count(text: Column, sql_type: str = "bigint") -> Column:
    """Parse the first number in text such as `1,234`, `1.2k` or `2M stars`, truncating to an integer.

    Returns 0 if the count is missing, malformed or overflows `sql_type`.
    """
    cleaned = replace(text, lit(","))
    number = regexp_extract(cleaned, COUNT_PATTERN, 1).try_cast("double")
    suffix = regexp_extract(cleaned, COUNT_PATTERN, 2)
    multiplier = (
        when(suffix.isin("k", "K"), 1e3).when(suffix.isin("m", "M"), 1e6).otherwise(1.0)
    )
    # The double 2^63 is the only overflowing value that the cast doesn't reject.
    count = nullif(number * multiplier, lit(2.0**63)).try_cast(sql_type)
    return zeroifnull(count)


def clean_repo_name(text: Column) -> Column:
    """Remove all whitespace from a scraped `owner / name` string."""
    return regexp_replace(text, r"(?U)\s+", "")


def absolute_url(href: Column, site_url: str) -> Column:
    """Convert a site-relative link to an absolute URL. Return null if it is empty."""
    return when(href != "", concat(lit(site_url), href))


def decode_base64(content: Column) -> Column:
    """Decode base64 text to bytes, ignoring line breaks and other non-base64 ASCII characters.

    Returns null if the text contains non-ASCII characters or is missing padding.
    """

    def decode(encoded: Column) -> Column:
        def validate_padding(decoded: Column) -> Column:
            padding = repeat(lit("="), pmod(-octet_length(decoded), lit(3)))
            return when(encoded.endswith(padding), decoded)

        return let(
            try_to_binary(replace(encoded, lit("=")), lit("base64")), validate_padding
        )

    def clean_and_decode(text: Column) -> Column:
        # Nearly all inputs only need newlines removed, and the regex fallback is ten times slower.
        fast_path = let(replace(text, lit("\n")), decode)
        fallback = let(regexp_replace(text, "[^A-Za-z0-9+/=]+", ""), decode)
        return when(length(text) == octet_length(text), coalesce(fast_path, fallback))

    return let(content, clean_and_decode)


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, dropping invalid sequences.

    Spark replaces invalid bytes with U+FFFD, so existing U+FFFD characters are temporarily escaped.
    """
    escapes = [(ESCAPE, ESCAPE + "0"), (REPLACEMENT_CHARACTER, ESCAPE + "1")]

    def drop_invalid_bytes(raw: Column) -> Column:
        text = raw
        for character, escaped in escapes:
            text = replace(text, lit(character), lit(escaped))
        text = replace(make_valid_utf8(text), lit(REPLACEMENT_CHARACTER))
        for character, escaped in reversed(escapes):
            text = replace(text, lit(escaped), lit(character))
        return when(is_valid_utf8(raw), raw).otherwise(text)

    return let(data.cast("string"), drop_invalid_bytes)


def default_if_empty(text: Column, default: str) -> Column:
    """Replace a null or empty string with `default`."""
    return when(text != "", text).otherwise(default)


def ascii_lower(text: Column, drop: str = "") -> Column:
    """Lowercase ASCII letters and remove the characters in `drop`, leaving all others unchanged."""
    return translate(text, string.ascii_uppercase + drop, string.ascii_lowercase)


def spelling_key(tool: Column) -> Column:
    """Normalize a tool name to a key that ignores case and separators."""
    return ascii_lower(tool, drop=" -_.")


def words(text: Column) -> Column:
    """Extract the distinct lowercase alphanumeric tokens from text in any Unicode script."""
    return array_distinct(regexp_extract_all(lower(text), lit(r"(?U)\p{Alnum}+"), 0))


def join_items(items: Column | str) -> Column:
    """Join an array's non-null elements into a pipe-delimited string for flat output."""
    return array_join(items, "|")
