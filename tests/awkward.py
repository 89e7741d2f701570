"""Input row builders and edge-case rows that cover the boundary conditions of each rule.

All names, pages, replies and corrupted texts here are synthetic test data.
"""

import base64
import json
from datetime import date
from itertools import count

from tests.support import TODAY, at, days_ago

_id_counter = count(1_000_000)

BASE_LABEL = {
    "tools": ["Kiln"],
    "category": "Data",
    "maturity": "growing",
    "confidence": 0.5,
    "use_case": "x",
}


def signal(day=TODAY, tools=("Kiln",), **fields) -> dict:
    base = {
        "repo_name": "ada/kiln",
        "stars_today": 1,
        "language": "Pyrel",
        **BASE_LABEL,
    }
    return (
        base
        | {"scraped_date": day, "tools": None if tools is None else list(tools)}
        | fields
    )


def record(repo_name="ada/kiln", day=TODAY, **fields) -> dict:
    base = {
        "record_id": next(_id_counter),
        "feed_id": 1,
        "pos": 0,
        "stars_today": 1,
        "arrived_at": at(1),
    }
    return (
        base
        | {
            "scraped_date": day,
            "repo_name": repo_name,
            "topics": [],
            "readme_snippet": "",
        }
        | fields
    )


def reply(text, repo_name="ada/kiln", day=TODAY, **fields) -> dict:
    base = {
        "reply_id": next(_id_counter),
        "provider": "local",
        "replied_at": at(2),
        "latency_ms": 5,
    }
    return base | {"scraped_date": day, "repo_name": repo_name, "reply": text} | fields


def label(**fields) -> str:
    return json.dumps(BASE_LABEL | fields)


def make_capture(body, feed_id=1, day=TODAY, **fields) -> dict:
    base = {"capture_id": next(_id_counter), "fetched_at": at(1), "status": 200}
    return base | {"feed_id": feed_id, "scraped_date": day, "body": body} | fields


def make_payload(body, repo_name="ada/kiln", day=TODAY, **fields) -> dict:
    return make_capture(body, day=day, repo_name=repo_name, **fields)


def readme(data: bytes) -> str:
    return json.dumps({"content": base64.encodebytes(data).decode()})


def make_delivery(content, file_name=f"{TODAY}.json", feed_id=1, **fields) -> dict:
    text = (
        content
        if content is None or isinstance(content, str)
        else json.dumps(content, indent=1)
    )
    base = {
        "file_id": next(_id_counter),
        "feed_id": feed_id,
        "file_name": file_name,
        "arrived_at": at(1),
    }
    return base | {"content": text} | fields


def make_batch(signals, day=TODAY, run_no=1, **fields) -> dict:
    base = {
        "batch_id": next(_id_counter),
        "scraped_date": day,
        "run_no": run_no,
        "arrived_at": at(1),
    }
    return base | {"signals": signals} | fields


def card(repo_name="ada/kiln", inner="") -> str:
    title = repo_name.replace("/", " /\n ")
    return f'<article class="Box-row"><h2><a href="/{repo_name}">{title}</a></h2>{inner}</article>'


def twice(row: dict) -> list[dict]:
    return [row, row]


UNSTORED_DAY = date(2024, 5, 20)

SIGNALS = [
    {},
    *twice(
        signal(
            tools=[
                "Kiln",
                "Kiln",
                None,
                "",
                "kiln",
                "K-i_l.n ",
                "É",
                "é",
                "😀",
                "\uffee",
            ]
        )
    ),
    *[
        signal(days_ago(days), stars_today=-days)
        for days in (-3, 7, 8, 30, 31, 37, 38, 90, 91)
    ],
    signal(None),
    signal(tools=None),
    signal(tools=[]),
    signal(
        tools=["Loom"], category=None, maturity=None, stars_today=None, repo_name=None
    ),
    signal(days_ago(9), ["Loom"], category=None),
    signal(tools=["Anvil"], repo_name=None),
    signal(days_ago(-1), ["Anvil"], repo_name="zed/anvil"),
    signal(category="", maturity="stable", repo_name="", language="", use_case=None),
    signal(repo_name="/ownerless", confidence=float("nan"), stars_today=2**31 - 1),
    signal(repo_name="slashless", confidence=85.0, stars_today=2**31 - 1),
    signal(repo_name="a/b/c", confidence=0.75),
    signal(date(1999, 12, 31), repo_name=None),
    *[
        signal(tools=["P", "Q", "R", "S", "T", ""], repo_name=f"stack/{n}")
        for n in range(3)
    ],
]

RECORDS = [
    *twice(
        record(topics=["a", None, "a", ""], description="{braces} %s 100%", language="")
    ),
    record(feed_id=2, topics=[None], description="", stars_total=0),
    record("", pos=1, description=" "),
    record("ada/", pos=1),
    record("plain", pos=2, readme_snippet='KILN "quoted"\r\n\u2028é😀\0'),
    record("ada/topical", pos=3, topics=[None, "t1", "t2", "t3", "t4"]),
    record("ada/blank-topic", pos=4, topics=[""]),
    *[
        record("ada/loom", days_ago(days), feed_id=3, stars_total=50 + days)
        for days in (0, 2, 5, 6)
    ],
    record("ada/loom", days_ago(6), feed_id=3, stars_today=9),
    *[record(f"long/{n}", feed_id=4, pos=n // 2) for n in range(30)],
    *[
        record("ada/wait", arrived_at=at(hours))
        for hours in (-46.001, -46, 1.9999, 2, 2.001, 3, 9)
    ],
    record("catalog/stale", stars_total=0, language="", description="new"),
]

REPLIES = [
    *twice(reply(label(tools=[]))),
    *[
        reply(label(tools=[]), name)
        for name in ("", "ada/", "ada/topical", "ada/blank-topic")
    ],
    reply(
        label(tools=["kiln", "kiln", "", "É", "Ghost"], repo_name="not/this"), "plain"
    ),
    reply(label(tools=[]), "ada/", provider="cloud_b"),
    reply(label(), "ada/loom"),
    reply(None, "ada/loom", call_error="timeout", latency_ms=None),
    reply(label(category="Web"), "ada/loom", provider="cloud_b"),
    reply(label(), "ada/loom", provider="elsewhere", latency_ms=None),
    *[reply(label(), "ada/wait", replied_at=at(hours)) for hours in (2, 2, 2.002, 8)],
    reply("no", "ada/wait", replied_at=at(4)),
    *[
        reply(text, "bad/reply")
        for text in ("", "null", label() + " ok", label()[:-1] + ",}")
    ],
    *[
        reply(label(confidence=value), "odd/confidence")
        for value in ("0.25", "1", True, 1.01, -0.1)
    ],
]

PAGES = [
    make_capture(
        card(inner="<p>a <b>b</b> c &amp; d</p>") + card("zed/anvil"), day=UNSTORED_DAY
    ),
    make_capture(card(), feed_id=2),
    make_capture(card(), feed_id=2, status=500),
    make_capture('<article class="Box-row">no link</article>', feed_id=3),
    make_capture(None, feed_id=4),
    make_capture("".join(card(f"many/{n}") for n in range(27)), feed_id=5),
    make_capture(card(), feed_id=6, status=None, day=days_ago(200)),
]

SEARCHES = [
    make_capture(
        json.dumps({"items": [{"full_name": "unused/search"}]}), day=UNSTORED_DAY
    ),
    make_capture(
        json.dumps(
            {"items": [{}, 7, {"full_name": "ada/kiln", "stargazers_count": None}]}
        ),
        2,
    ),
    make_capture(
        json.dumps({"items": [{"full_name": "ada/kiln", "topics": ["own"]}]}),
        3,
        UNSTORED_DAY,
    ),
    make_capture('{"items": [{"full_name": "cut', 4),
]

TOPIC_PAYLOADS = [
    *twice(make_payload('{"names": ["kiln", "b"]}', day=UNSTORED_DAY)),
    make_payload('{"names": ["good"]}'),
    make_payload('{"names": ["refused"]}', status=403),
    make_payload('{"names": ["old"]}', "ada/loom", days_ago(5)),
    make_payload('{"names": ["mixed", 1]}', "ada/loom", days_ago(2)),
    make_payload('{"names": []}', "ada/loom"),
    *[
        make_payload(None, status=status, fetched_at=at(30.25))
        for status in [200] * 9 + [None, 429, 500]
    ],
]

README_PAYLOADS = [
    *twice(make_payload(readme("\ufeffKiln\r\n😀".encode() * 200), day=UNSTORED_DAY)),
    make_payload(readme(b"a\xffb" + "\ufffd".encode() + b"\xe2\x82")),
    make_payload(readme(b"earlier"), "ada/loom", days_ago(3)),
    make_payload('{"content": "YQ"}', "ada/loom"),
    make_payload('{"content": 1234}', "plain"),
]

FILES = [
    make_delivery(
        [{"repo_name": "overtaken/kiln"}], f"{UNSTORED_DAY}.json", arrived_at=at(0)
    ),
    make_delivery(
        [
            {
                "repo_name": "ada/kiln",
                "stars_today": "12",
                "stars_total": 12.0,
                "extra": {},
            },
            {"repo_name": "ada/toolless", "topics": ["a", "b", "c", "d"]},
            {"repo_name": "no/match"},
            {"repo_name": "big/kiln", "stars_today": 2**31},
            {"repo_name": "null/kiln", "topics": ["a", None]},
            '{"repo_name": "quoted/kiln"}',
            [],
            None,
        ],
        f"{UNSTORED_DAY}.json",
    ),
    make_delivery([], "2019-01-01.json"),
    make_delivery([], "1999-12-31.json"),
    make_delivery([{"repo_name": "early/kiln"}], "2020-01-01.json", feed_id=-1),
    make_delivery([{"repo_name": "ada/kiln"}], "2024-04-20.json"),
    *[
        make_delivery(text, "2024-05-21.json", n)
        for n, text in enumerate([None, " ", "{}", "[] x", "[1,]"])
    ],
    *[
        make_delivery([], name)
        for name in ("2024-02-30.json", "../2024-04-29.json", "2024-04-29.json\n", "")
    ],
]

BATCHES = [
    *twice(
        make_batch(
            [{}, None, signal(confidence=0.1), signal(confidence=0.1)], UNSTORED_DAY, 2
        )
    ),
    make_batch([signal(repo_name="old/run")], UNSTORED_DAY, 1, arrived_at=at(5)),
    make_batch([signal()], days_ago(7), 1, arrived_at=at(-900)),
    make_batch(None, days_ago(7), 2),
    make_batch([], days_ago(7), 2),
]

CATALOG = [
    {"repo_name": "", "checked_on": TODAY},
    {"repo_name": "ada/kiln", "created": days_ago(31), "checked_on": TODAY},
    {
        "repo_name": "edge/out",
        "created": days_ago(7),
        "stars_total": 9,
        "checked_on": TODAY,
    },
    {
        "repo_name": "edge/in",
        "created": days_ago(6),
        "language": "",
        "checked_on": TODAY,
    },
    {
        "repo_name": "edge/future",
        "created": days_ago(-1),
        "stars_total": -4,
        "checked_on": TODAY,
    },
    {
        "repo_name": "catalog/stale",
        "stars_total": 7,
        "topics": [None, "t"],
        "checked_on": days_ago(1),
    },
]

RULES = [
    {
        "keyword": "kiln",
        "priority": -1,
        "tool": "Kiln",
        "category": "Data",
        "maturity": "growing",
    },
    {"keyword": "toolless", "priority": -1, "category": "Web", "maturity": "emerging"},
    {"keyword": "anvil", "priority": -1, "tool": "Anvil", "category": "Games"},
]

EDGE_CASE_ROWS = {
    "tech_signals": SIGNALS,
    "raw_repos": RECORDS,
    "model_replies": REPLIES,
    "trending_pages": PAGES,
    "search_results": SEARCHES,
    "topic_payloads": TOPIC_PAYLOADS,
    "readme_payloads": README_PAYLOADS,
    "snapshot_files": FILES,
    "signal_batches": BATCHES,
    "repo_catalog": CATALOG,
    "keyword_rules": RULES,
}
