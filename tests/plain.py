"""Row-by-row versions of the capture rules, in plain Python, to compare the jobs with."""

import base64
import json
import re
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

from tests.support import read_rows


class _HTMLTreeParser(HTMLParser):
    def __init__(self, page: str):
        super().__init__()
        self.stack = [Element("page")]
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.stack[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("br", "img", "meta"):
            self.stack.append(element)

    def handle_endtag(self, tag):
        if self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_data(self, data):
        SubElement(self.stack[-1], "text").text = data.strip()


def _get_first_text(elements) -> str | None:
    return next(("".join(element.itertext()) for element in elements), None)


def count(text: str | None, bits: int = 64) -> int:
    found = re.search(
        r"([0-9.]+)\s*([km])?", (text or "").replace(",", ""), re.IGNORECASE
    )
    if not found or not re.fullmatch(r"[0-9]+\.?[0-9]*|\.[0-9]+", found[1]):
        return 0
    value = float(found[1]) * {"k": 10**3, "m": 10**6, "": 1}[(found[2] or "").lower()]
    return int(value) if value < 2 ** (bits - 1) else 0


def _is_successful_capture(capture: dict | None) -> bool:
    return bool(capture) and capture["status"] is not None and capture["status"] < 400


def page_rows(capture: dict | None, limit: int | None = 25) -> list[dict]:
    if not _is_successful_capture(capture):
        return []
    articles = _HTMLTreeParser(capture["body"] or "").stack[0].iter("article")
    cards = [
        article for article in articles if "Box-row" in article.get("class", "").split()
    ]
    daily = {"d-inline-block", "float-sm-right"}
    return [
        {
            "pos": pos,
            "repo_name": "".join(_get_first_text(links).split()),
            "description": _get_first_text(card.iter("p")),
            "language": _get_first_text(
                card.findall(".//*[@itemprop='programmingLanguage']")
            ),
            "stars_today": count(
                _get_first_text(
                    s
                    for s in card.iter("span")
                    if daily <= set(s.get("class", "").split())
                ),
                32,
            ),
            "stars_total": count(
                _get_first_text(
                    a
                    for a in card.iter("a")
                    if a.get("href", "").endswith("/stargazers")
                )
            ),
            "topics": [],
            "url": (
                "https://code.example" + links[0].get("href")
                if links[0].get("href")
                else None
            ),
        }
        for pos, card in enumerate(cards[:limit])
        if (links := card.findall(".//h2//a"))
    ]


def _get_json_field(capture: dict, key: str):
    try:
        return json.loads(capture["body"]).get(key)
    except (TypeError, ValueError, AttributeError):
        return None


def _is_string_list(value) -> bool:
    return isinstance(value, list) and all(isinstance(item, str) for item in value)


def search_rows(capture: dict | None) -> list[dict]:
    items = (
        _get_json_field(capture, "items") if _is_successful_capture(capture) else None
    )
    types = {
        "full_name": str,
        "description": str,
        "language": str,
        "html_url": str,
        "stargazers_count": int,
    }
    return [
        {
            "pos": pos,
            "repo_name": item.get("full_name") or "",
            "stars_today": 0,
            "stars_total": item.get("stargazers_count", 0),
            "topics": item.get("topics") or [],
            "url": item.get("html_url"),
            **{key: item.get(key) for key in ("description", "language")},
        }
        for pos, item in enumerate(items[:25] if isinstance(items, list) else [])
        if isinstance(item, dict)
        and all(
            item.get(key) is None or type(item[key]) is kind
            for key, kind in types.items()
        )
        and (item.get("topics") is None or _is_string_list(item["topics"]))
    ]


def topics(payload: dict | None) -> list[str]:
    names = (
        _get_json_field(payload, "names")
        if payload and payload["status"] == 200
        else None
    )
    return names if _is_string_list(names) else []


def snippet(payload: dict | None) -> str:
    content = (
        _get_json_field(payload, "content")
        if payload and payload["status"] == 200
        else None
    )
    try:
        return str(base64.b64decode(content), "utf-8", "ignore")[:800]
    except (TypeError, ValueError):
        return ""


def sort_captures_by_time(captures: list[dict]) -> list[dict]:
    return sorted(
        captures,
        key=lambda row: (row["scraped_date"], row["fetched_at"], row["capture_id"]),
    )


def get_latest_captures(data_dir: str, table: str, key: str) -> dict:
    return {
        (row[key], row["scraped_date"]): row
        for row in sort_captures_by_time(read_rows(data_dir, table))
    }


def listings(data_dir: str) -> dict:
    """The entries of each feed and day, before any lookup."""
    pages = get_latest_captures(data_dir, "trending_pages", "feed_id")
    searches = get_latest_captures(data_dir, "search_results", "feed_id")
    chosen = {}
    for key in pages | searches:
        from_page = page_rows(pages.get(key))
        place = {
            "feed_id": key[0],
            "scraped_date": key[1],
            "source": "page" if from_page else "search",
        }
        chosen[key] = [
            place | row for row in from_page or search_rows(searches.get(key))
        ]
    return chosen


def snapshots(data_dir: str) -> list[dict]:
    topic_lookups = get_latest_captures(data_dir, "topic_payloads", "repo_name")
    readme_lookups = get_latest_captures(data_dir, "readme_payloads", "repo_name")
    entries = [entry for listing in listings(data_dir).values() for entry in listing]
    for entry in entries:
        key = entry["repo_name"], entry["scraped_date"]
        entry["topics"] = entry["topics"] or topics(topic_lookups.get(key))
        entry["readme_snippet"] = snippet(readme_lookups.get(key))
    return entries


def flat(rows: list[dict], *without: str) -> list[dict]:
    return [
        {
            name: (
                "|".join(item for item in value if item is not None)
                if isinstance(value, list)
                else value
            )
            for name, value in row.items()
            if name not in without
        }
        for row in rows
    ]
