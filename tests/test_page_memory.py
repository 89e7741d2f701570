"""Tests for Python worker memory usage during page parsing. All pages are synthetic."""

import tracemalloc

import pyarrow as pa
from pyspark.sql.functions import arrow_udf

from stacktide.functions.cards import CARDS_ARROW_TYPE, parse_page_batch, read_cards
from stacktide.jobs.scrape import Captures, build_snapshots
from stacktide.operators import captures
from tests.awkward import make_capture, card
from tests.support import write_tables


def test_parsing_large_batch_uses_bounded_python_memory():
    pages = [card(f"owner/repo{n}") * 5 for n in range(2001)] + [None, ""]
    batch = pa.array(pages)
    tracemalloc.start()
    try:
        parsed_cards = parse_page_batch(batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert parsed_cards == pa.array(map(read_cards, pages), CARDS_ARROW_TYPE)
    assert peak_bytes < 1 << 19
    assert parse_page_batch(batch[:0]) == pa.array([], CARDS_ARROW_TYPE)


def test_scrape_limits_arrow_batch_bytes(spark, tmp_path, monkeypatch):
    original_cards = captures.cards

    @arrow_udf("string")
    def check_batch_size(pages: pa.Array) -> pa.Array:
        if pages.nbytes > 3 << 20:
            raise ValueError(f"A batch of {pages.nbytes} bytes")
        return pages

    monkeypatch.setattr(
        captures,
        "cards",
        lambda html, limit: original_cards(check_batch_size(html), limit),
    )
    pages = [make_capture(card() + " " * 100_000, feed_id) for feed_id in range(300)]
    assert build_snapshots(
        Captures.read(spark, write_tables(tmp_path, trending_pages=pages))
    ).count() == len(pages)
