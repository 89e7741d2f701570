"""Tests for parsing trending pages, search results and lookups. All markup and payloads are synthetic."""

import html
import json
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from stacktide.functions.cards import read_cards
from stacktide.functions.text import parse_count
from stacktide.jobs.scrape import Captures, scrape
from stacktide.operators import captures, lookups
from stacktide.plans import loading, scraping, streams
from stacktide.plans.labelling_sql import with_keyword_labels, with_fallback_tools
from stacktide.plans.shared_sql import (
    CATEGORY_LIST,
    STORED_DAYS,
    TIER_LIST,
    flatten_signals,
    momentum,
)
from tests import plain
from tests.awkward import make_capture, card, make_payload, readme
from tests.support import (
    TODAY,
    assert_same_rows,
    days_ago,
    collect_dicts,
    make_df,
    read_rows,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)


def test_parse_count(spark):
    cases = {
        "1,234": 1234,
        "1.2k": 1200,
        "2,345 stars today": 2345,
        "2\u00a0M": 2_000_000,
        "-5": 5,
        ".5K": 500,
        "3 months": 3_000_000,
        "4.1m": 4_099_999,
        "2147483647": 2**31 - 1,
        "2147483648": 0,
        "1.2.3": 0,
        "approx. 7": 0,
        "none": 0,
        "": 0,
        None: 0,
    }
    texts = make_df(spark, "text string", [{"text": text} for text in cases])
    assert (
        dict(texts.select("text", parse_count(col("text"), "int")).collect()) == cases
    )


@pytest.mark.parametrize(
    "inner, description",
    [
        ("", None),
        ("<p></p><p>second</p>", ""),
        ("<p>a <b>b</b> c</p>", "abc"),
        ("<P>a<br>b <img src=x> c<br/></P> tail", "abc"),
        ("<p>&nbsp;1 &lt; 2 < 3 &#8230;\n</p>", "1 < 2 < 3 …"),
        ("<p>a <!-- note --> b<script>c</script></p>", "ab"),
        ('<p title="a > b">text</p>', "text"),
    ],
)
def test_extracts_card_description(inner, description):
    assert read_cards(card(inner=inner), 25)[0].get("description") == description


def test_field_text_includes_nested_elements():
    inner = '<span class="float-sm-right x d-inline-block"><span/><span>1</span>2 stars</span><span>9</span>'
    assert read_cards(card(inner=inner), 25)[0]["stars_today"] == "12 stars"


@pytest.mark.parametrize(
    "page",
    [
        f"<!-- {card()} -->",
        f"<script>'{card()}'</script>",
        card().replace("Box-row", "box-row"),
        card().replace("Box-row", "Box-row-promo"),
        card().replace("article", "div"),
        "<![unknown section",
        None,
    ],
    ids=lambda page: str(page)[:30],
)
def test_ignores_non_card_markup(page):
    assert read_cards(page, 25) == []


@given(st.lists(st.text(st.characters(exclude_categories=["Cs", "Cc"])), max_size=5))
def test_escaped_descriptions_round_trip(texts):
    page = "".join(card(inner=f"<p>{html.escape(text)}</p>") for text in texts)
    assert [parsed["description"] for parsed in read_cards(page, 25)] == [
        text.strip() for text in texts
    ]


@given(
    st.lists(
        st.sampled_from(
            [card()[:29], "</article>", "<p>", "</p>", "<a", "<![", "&#", "x", ">"]
        )
    )
)
def test_malformed_markup_never_raises(fragments):
    assert len(read_cards("".join(fragments), 2)) <= 2


def test_limit_applies_before_cards_without_link_are_skipped(spark):
    page = (
        '<article class="Box-row"><a href="/x">x</a></article>'
        + card("a/second")
        + card("a/third")
    )
    entries = captures.parse_trending_pages(
        make_df(spark, "trending_pages", [make_capture(page)]), limit=2
    )
    assert collect_sorted_tuples(
        entries, "pos", "repo_name", "url", "stars_today", "stars_total"
    ) == [(1, "a/second", "https://code.example/a/second", 0, 0)]


def test_dropping_invalid_search_items_preserves_positions(spark):
    invalid_items = [
        None,
        [],
        {"full_name": 1},
        {"topics": [1]},
        {"stargazers_count": 1.5},
        {"html_url": {}},
    ]
    body = json.dumps(
        {"items": [*invalid_items, {}, {"stargazers_count": None, "topics": None}]}
    )
    entries = captures.parse_search_results(
        make_df(spark, "search_results", [make_capture(body)])
    )
    assert collect_sorted_tuples(
        entries, "pos", "repo_name", "stars_total", "topics"
    ) == [(6, "", 0, []), (7, "", None, [])]


def test_search_star_count_accepts_numeric_strings(spark):
    items = [{"stargazers_count": count} for count in (12.0, "12", "1,234", True)]
    searches = make_df(
        spark, "search_results", [make_capture(json.dumps({"items": items}))]
    )
    assert collect_sorted_tuples(
        captures.parse_search_results(searches), "pos", "stars_total"
    ) == [(0, 12), (1, 12)]


def test_overlong_html_entity_does_not_affect_surrounding_content():
    page = card(inner=f"<p>a&#{'9' * 5000};b&#{'0' * 5000}65;&lt;</p>") + card()
    assert [parsed.get("description") for parsed in read_cards(page)] == [
        "a\ufffdbA<",
        None,
    ]


def test_raw_card_extraction_ignores_listing_limit(spark):
    pages = make_df(
        spark,
        "trending_pages",
        [make_capture("".join(card(f"a/{n}") for n in range(30)))],
    )
    assert collect_sorted_tuples(captures.extract_raw_cards(pages), "pos") == [
        (pos,) for pos in range(30)
    ]


def test_ignores_deeply_nested_unknown_json_fields(spark):
    extra = f'"extra": {"[" * 150}{"]" * 150}'
    body = f'{{"items": [{{"full_name": "a/b", "topics": ["x"], {extra}}}, 7, {{"topics": [[]]}}], {extra}}}'
    entries = captures.parse_search_results(
        make_df(spark, "search_results", [make_capture(body)])
    )
    assert collect_sorted_tuples(entries, "pos", "repo_name", "topics") == [
        (0, "a/b", ["x"])
    ]
    assert decode_snippets(spark, [f'{{{extra}, "content": "aGk=\\n"}}']) == ["hi"]


def decode_snippets(spark, bodies, chars=800):
    payloads_df = make_df(
        spark, "readme_payloads", [make_payload(body) for body in bodies]
    )
    return [
        text
        for _, text in collect_sorted_tuples(
            lookups.decode_readmes(payloads_df, chars), "capture_id", "readme_snippet"
        )
    ]


def test_base64_decoding_edge_cases(spark):
    cases = {
        "aGVs\nbG8=\n": "hel",
        "aG*k\r\n =": "hi",
        "YQ=\n=": "a",
        "YQ===": "a",
        "Yf9i": "ab",
        "YfCfmIBiYw==": "a😀b",
        "YQ": "",
        "YQ=": "",
        "YQ  ": "",
        "YWJjZ": "",
        "YWJj\u2003": "",
        "": "",
    }
    bodies = [json.dumps({"content": content}) for content in cases]
    assert decode_snippets(spark, bodies, chars=3) == list(cases.values())


BYTE_CHUNK_STRATEGY = st.binary(max_size=4) | st.sampled_from(
    [
        "\ufffd".encode(),
        b"\x1b",
        b"0",
        b"1",
        b"\xed\xa0\x80",
        b"\xf0\x9f",
        "😀".encode(),
    ]
)


@settings(max_examples=4)
@given(
    st.lists(
        st.lists(BYTE_CHUNK_STRATEGY, max_size=8).map(b"".join),
        min_size=50,
        max_size=50,
    )
)
def test_utf8_decoding_matches_python(spark, contents):
    assert decode_snippets(spark, map(readme, contents)) == [
        content.decode(errors="ignore") for content in contents
    ]


def test_parsers_match_reference(spark, data_dir):
    def build_expected(table, parse, *excluded_columns):
        rows = read_rows(data_dir, table)
        return plain.flat(
            [{"capture_id": c["capture_id"]} | row for c in rows for row in parse(c)],
            *excluded_columns,
        )

    pages = build_expected("trending_pages", plain.page_rows, "topics")
    assert_same_rows(scraping.parse_trending_pages(spark, data_dir), pages)
    searches = build_expected("search_results", plain.search_rows)
    assert_same_rows(scraping.parse_search_results(spark, data_dir), searches)

    identities = (
        scraping.normalize_repo_identity(spark, data_dir)
        .groupBy("repo_name", "url")
        .sum("cards")
    )
    assert {
        (name, url): card_count for name, url, card_count in identities.collect()
    } == Counter(
        (row["repo_name"], row["url"])
        for row in build_expected("trending_pages", lambda c: plain.page_rows(c, None))
    )
    counts = collect_dicts(scraping.parse_counts(spark, data_dir))
    assert counts and all(row["stars"] == plain.count(row["written"]) for row in counts)


def test_readmes_match_reference(spark, data_dir):
    decoded = {
        row["capture_id"]: row | {"readme_snippet": plain.snippet(row)}
        for row in read_rows(data_dir, "readme_payloads")
    }
    expected = plain.flat(decoded.values(), "status", "body", "fetched_at")
    assert_same_rows(scraping.decode_readmes(spark, data_dir), expected)

    latest_payloads = plain.get_latest_captures(
        data_dir, "readme_payloads", "repo_name"
    )
    assert dict(scraping.attach_readmes(spark, data_dir).collect()) == {
        row["record_id"]: plain.snippet(
            latest_payloads.get((row["repo_name"], row["scraped_date"]))
        )
        for row in read_rows(data_dir, "raw_repos")
    }


def test_lookup_repairs_match_reference(spark, data_dir, as_if_large):
    lookup_specs = [
        ("topics", "topics_from", read_rows(data_dir, "topic_payloads"), plain.topics),
        (
            "readme_snippet",
            "readme_from",
            read_rows(data_dir, "readme_payloads"),
            plain.snippet,
        ),
    ]
    expected = {}
    for row in read_rows(data_dir, "raw_repos"):
        repaired = expected[row["record_id"]] = {"record_id": row["record_id"]}
        for field, source_date_field, payloads, decode in lookup_specs:
            repaired |= {field: row[field], source_date_field: None}
            repo_payloads = [
                lookup for lookup in payloads if lookup["repo_name"] == row["repo_name"]
            ]
            for lookup in plain.sort_captures_by_time(repo_payloads):
                if (
                    not row[field]
                    and lookup["scraped_date"] <= row["scraped_date"]
                    and decode(lookup)
                ):
                    repaired |= {
                        field: decode(lookup),
                        source_date_field: lookup["scraped_date"],
                    }
    assert_same_rows(
        scraping.repair_missed_lookups(spark, data_dir), plain.flat(expected.values())
    )


def test_listings_match_reference(spark, data_dir):
    listings = plain.listings(data_dir)
    entries = [entry for listing in listings.values() for entry in listing]
    assert_same_rows(scraping.source_fallback(spark, data_dir), plain.flat(entries))
    assert_same_rows(
        streams.stream_scrape_listings(spark, data_dir), plain.flat(entries, "topics")
    )

    daily_stats = []
    for day in {day for _, day in listings}:
        day_listings = [rows for key, rows in listings.items() if key[1] == day]
        feed_counts = Counter(
            rows[0]["source"] if rows else None for rows in day_listings
        )
        entry_counts = Counter(
            entry["source"] for entry in entries if entry["scraped_date"] == day
        )
        fallback_share = (
            entry_counts["search"] / entry_counts.total() if entry_counts else None
        )
        daily_stats.append(
            (
                day,
                feed_counts.total(),
                feed_counts["page"],
                feed_counts["search"],
                feed_counts[None],
                entry_counts.total(),
                fallback_share,
            )
        )
    assert collect_sorted_tuples(
        scraping.fallback_share_by_day(spark, data_dir)
    ) == sorted(daily_stats)


def test_saved_snapshots_match_reference(spark, data_dir, as_if_large):
    assert_same_rows(
        scraping.scrape_to_snapshots(spark, data_dir),
        plain.flat(plain.snapshots(data_dir)),
    )


def test_unsaved_snapshots_match_reference(spark, data_dir):
    assert_same_rows(
        scraping.build_snapshots(spark, data_dir), plain.flat(plain.snapshots(data_dir))
    )


def test_end_to_end_run_matches_individual_stages(spark, data_dir, tmp_path):
    unchanged_tables = {
        name: read_rows(data_dir, name) for name in ("tech_signals", "keyword_rules")
    }
    scraped_dir = write_tables(
        tmp_path, raw_repos=plain.snapshots(data_dir), **unchanged_tables
    )
    signals_sql = with_fallback_tools(
        f"(FROM {with_keyword_labels('raw_repos')} WHERE category IN {CATEGORY_LIST} AND maturity IN {TIER_LIST})"
    )
    new_signals = run_sql(
        f"{flatten_signals(signals_sql)} WHERE scraped_date NOT IN {STORED_DAYS}",
        scraped_dir,
    )
    assert new_signals
    assert_same_rows(loading.scrape_and_extract(spark, data_dir), new_signals)
    expected = run_sql(f"FROM {momentum(30, signals_sql)}", scraped_dir)
    assert_same_rows(loading.captures_to_momentum(spark, data_dir), expected)


def test_rerun_overwrites_or_clears_only_affected_listings(spark, warehouse):
    def run_scrape(*pages):
        empty_dfs = [make_df(spark, name, []) for name in Captures._fields[1:]]
        scrape(
            Captures(make_df(spark, "trending_pages", list(pages)), *empty_dfs),
            warehouse.snapshots,
        )

    old_page = card("old/a") + card("old/b")
    run_scrape(
        *[make_capture(old_page, feed) for feed in (1, 2, 3)],
        make_capture(card(), 1, days_ago(1)),
    )
    run_scrape(make_capture(card("new/a"), 1), make_capture(card(), 2, status=503))
    assert collect_sorted_tuples(
        warehouse.snapshots.read(), "scraped_date", "feed_id", "repo_name"
    ) == [
        (days_ago(1), 1, "ada/kiln"),
        (TODAY, 1, "new/a"),
        (TODAY, 3, "old/a"),
        (TODAY, 3, "old/b"),
    ]
    assert collect_sorted_tuples(
        warehouse.snapshots.read([TODAY], feed_id=1), "repo_name"
    ) == [("new/a",)]
