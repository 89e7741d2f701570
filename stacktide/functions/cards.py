"""Parse the repository cards on a trending page.

Spark has no HTML functions, so this step runs in Python over Arrow batches. It only extracts raw
text; cleaning is left to column expressions. Parsing is the scrape job's main cost, and tokenizing
pages with a single regex is several times faster than `html.parser`.
"""

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CARD_FIELDS = ("title", "href", "description", "language", "stars_today", "stars_total")
CARDS_ARROW_TYPE = pa.list_(pa.struct([(field, pa.string()) for field in CARD_FIELDS]))
PAGES_PER_CHUNK = 32

# HTML attribute values that identify a card and its fields.
CARD_CLASS = "Box-row"
LANGUAGE_ITEMPROP = "programmingLanguage"
STARS_TODAY_CLASSES = {"d-inline-block", "float-sm-right"}
STARS_TOTAL_HREF_END = "/stargazers"

# HTML elements that have no closing tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Every alternative can also terminate at end of input, so malformed markup is scanned only once.
MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style)[\s/>].*?(?:</\1\s*>|\Z)
           | (/?[a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
SELF_CLOSING = re.compile(r"""(?:^|[\s"'])/\Z""")
ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# Eight digits already exceed the maximum Unicode code point.
NUMERIC_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class ParsedPage:
    """An HTML page as an indexed sequence of tags. Comments and scripts are treated as unnamed tags."""

    def __init__(self, html: str):
        tokens = MARKUP.split(html)
        self.names = [name and name.lower() for name in tokens[2::4]]
        self.raw_attributes = tokens[3::4]
        self.texts_after = tokens[4::4]

    def attribute(self, tag_idx: int, attr_name: str) -> str:
        """Return the attribute's first value, or an empty string if it is missing."""
        raw_attrs = self.raw_attributes[tag_idx]
        if raw_attrs and attr_name in raw_attrs.lower():
            for name, *value_groups in ATTRIBUTE.findall(raw_attrs):
                if name.lower() == attr_name:
                    return _decode_entities("".join(value_groups))
        return ""

    def end(self, tag_idx: int, stop_idx: int) -> int:
        """Return the index of the tag that closes this element, or `stop_idx` if none comes before it."""
        name = self.names[tag_idx]
        if name in VOID_TAGS:
            return tag_idx
        closing_name, depth = f"/{name}", 0
        for idx in range(tag_idx, stop_idx):
            if self.names[idx] == name:
                depth += not SELF_CLOSING.search(self.raw_attributes[idx][-2:])
            elif self.names[idx] == closing_name:
                depth -= 1
            if depth == 0:
                return idx
        return stop_idx

    def text(self, tag_idx: int, stop_idx: int) -> str:
        """Strip each of the element's text nodes and concatenate them without a separator."""
        nodes = self.texts_after[tag_idx : self.end(tag_idx, stop_idx)]
        return "".join([_decode_entities(node).strip() for node in nodes if node])


def read_cards(html: str | None, limit: int | None = None) -> list[dict]:
    """Extract the raw fields of each card on a page, or of the first `limit` cards."""
    page = ParsedPage(html or "")
    article_indices = [
        tag_idx for tag_idx, name in enumerate(page.names) if name == "article"
    ]
    card_indices = [
        tag_idx
        for tag_idx in article_indices
        if CARD_CLASS in page.attribute(tag_idx, "class").split()
    ]
    return [_parse_card(page, start) for start in card_indices[:limit]]


def parse_page_batch(pages: pa.Array, limit: int | None = None) -> pa.Array:
    """Apply `read_cards` to each page, converting to Arrow in chunks to limit Python memory usage."""
    chunks = [
        pa.array(
            [
                read_cards(page.as_py(), limit)
                for page in pages[start : start + PAGES_PER_CHUNK]
            ],
            CARDS_ARROW_TYPE,
        )
        for start in range(0, len(pages), PAGES_PER_CHUNK)
    ]
    return pa.chunked_array(chunks, CARDS_ARROW_TYPE).combine_chunks()


def cards(html: Column, limit: int | None = None) -> Column:
    """Apply `read_cards` to an HTML column, returning an array of structs with `CARD_FIELDS`."""
    fields = ", ".join(f"{field} string" for field in CARD_FIELDS)

    @arrow_udf(f"array<struct<{fields}>>")
    def read_pages(pages: pa.Array) -> pa.Array:
        return parse_page_batch(pages, limit)

    return read_pages(html)


def _decode_entities(text: str) -> str:
    """Decode HTML entities. A numeric entity too large for Python to parse becomes U+FFFD."""
    try:
        return unescape(text)
    except ValueError:
        return unescape(NUMERIC_ENTITY.sub(r"&#\1", text))


def _parse_card(page: ParsedPage, start: int) -> dict:
    """Extract each field from its first matching element in the card."""
    end = page.end(start, len(page.names))
    field_indices = {}
    heading_end = start
    for tag_idx in range(start + 1, end):
        name = page.names[tag_idx]
        if name is None or name[0] == "/":
            continue
        if name == "h2" and tag_idx >= heading_end:
            heading_end = page.end(tag_idx, end)
        elif name == "p":
            field_indices.setdefault("description", tag_idx)
        elif name == "span" and STARS_TODAY_CLASSES.issubset(
            page.attribute(tag_idx, "class").split()
        ):
            field_indices.setdefault("stars_today", tag_idx)
        elif name == "a":
            if tag_idx < heading_end:
                field_indices.setdefault("title", tag_idx)
            if page.attribute(tag_idx, "href").endswith(STARS_TOTAL_HREF_END):
                field_indices.setdefault("stars_total", tag_idx)
        if page.attribute(tag_idx, "itemprop") == LANGUAGE_ITEMPROP:
            field_indices.setdefault("language", tag_idx)
    card = {field: page.text(tag_idx, end) for field, tag_idx in field_indices.items()}
    if "title" in field_indices:
        card["href"] = page.attribute(field_indices["title"], "href")
    return card
