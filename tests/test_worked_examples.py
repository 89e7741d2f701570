"""Small test cases with hand-calculated expected results. All model replies are synthetic."""

import pytest

from stacktide.operators import catalog, history, listings, providers, repos, series
from stacktide.operators.momentum import compute_calibrated_momentum
from stacktide.operators.replies import attach_labels_with_failover
from stacktide.operators.signals import enrichment_report
from tests.awkward import label, record, reply, signal
from tests.support import TODAY, at, days_ago, make_df, collect_sorted_tuples


def make_tool_signals_df(spark, **ages_by_tool):
    """Build a DataFrame with one signal for each age, in days, listed for each tool."""
    return make_df(
        spark,
        "tech_signals",
        [
            signal(days_ago(age), [tool])
            for tool in ages_by_tool
            for age in ages_by_tool[tool]
        ],
    )


def run_failover_labels(spark, records, replies):
    return attach_labels_with_failover(
        make_df(spark, "raw_repos", records),
        make_df(spark, "model_replies", replies),
        ["local"],
    )


def test_recent_repos_exclude_seven_day_old_repos_and_break_ties_by_name(spark):
    catalog_entries = [
        ("too/old", 7, 900),
        ("b/tied", 6, 5),
        ("a/tied", 0, 5),
        ("top/one", 3, 8),
        ("cut/off", 1, 1),
    ]
    rows = [
        {"repo_name": name, "created": days_ago(age), "stars_total": stars}
        for name, age, stars in catalog_entries
    ]
    top_repos_df = catalog.get_recent_top_repos(
        make_df(spark, "repo_catalog", rows), TODAY, limit=3
    )
    assert collect_sorted_tuples(top_repos_df, "place", "repo_name") == [
        (1, "top/one"),
        (2, "a/tied"),
        (3, "b/tied"),
    ]


def test_enrichment_report_includes_days_without_signals(spark):
    records = [
        record("good"),
        record("toolless"),
        record("invalid"),
        record("unasked", days_ago(1)),
    ]
    replies = [
        reply(label(), "good"),
        reply(label(tools=[]), "toolless"),
        reply("no", "invalid"),
    ]
    assert collect_sorted_tuples(
        enrichment_report(run_failover_labels(spark, records, replies))
    ) == [
        ("day", days_ago(1), 1, 1, 0, 1, 0),
        ("day", TODAY, 1, 3, 2, 1, 1),
        ("run", None, 2, 4, 2, 2, 1),
    ]


def test_7_and_30_day_windows_have_inclusive_lower_bounds(spark):
    daily_df = history.momentum_history(
        make_tool_signals_df(spark, a=[30, 7, 7]), TODAY, days_ago(-1)
    )
    assert collect_sorted_tuples(
        daily_df, "as_of", "last_7d", "last_30d", "momentum_score"
    ) == [
        (TODAY, 2, 3, 2.87),
        (days_ago(-1), 0, 2, 0.0),
    ]


def test_category_history_excludes_signals_after_as_of_date(spark):
    weekly_df = history.compute_category_momentum_history(
        make_tool_signals_df(spark, a=[0], b=[20]), days_ago(7), TODAY
    )
    assert collect_sorted_tuples(weekly_df, "as_of", "momentum_score", "tools") == [
        (days_ago(7), 0.0, 1),
        (TODAY, 2.15, 2),
    ]


def test_momentum_movers_are_classified_by_movement_type(spark):
    movers_df = history.find_momentum_movers(
        make_tool_signals_df(
            spark, new=[0], gone=[35], up=[20, 0], down=[10], steady=[7]
        ),
        TODAY,
    )
    assert collect_sorted_tuples(
        movers_df, "tool", "old_score", "new_score", "movement"
    ) == [
        ("down", 4.3, 0.0, "turned_cooling"),
        ("gone", 0.0, None, "left"),
        ("new", None, 4.3, "entered"),
        ("up", 0.0, 2.15, "turned_rising"),
    ]


def test_backtest_counts_tools_that_grew_per_verdict(spark):
    backtest_df = history.momentum_backtest(
        make_tool_signals_df(spark, a=[7, 1], b=[8], c=[20]),
        days_ago(7),
        days_ago(7),
        1,
    )
    assert collect_sorted_tuples(
        backtest_df, "verdict", "tools", "grew", "grew_share"
    ) == [("cooling", 1, 0, 0.0), ("rising", 2, 1, 0.5)]


def test_scorecard_deduplicates_redelivered_calls(spark):
    reply_texts = [
        label(confidence=0.25),
        label(confidence=0.75, tools=[]),
        "prose",
        None,
    ]
    replies = [
        reply(text, latency_ms=latency)
        for text, latency in zip(reply_texts, (10, 30, 20, None))
    ]
    scorecard_df = providers.build_provider_scorecard(
        make_df(spark, "model_replies", replies + replies[:1])
    )
    assert collect_sorted_tuples(scorecard_df) == [
        ("local", TODAY, 4, 1, 1, 2, 1, 0.5, 30)
    ]


def test_provider_agreement_uses_latest_valid_labels(spark):
    replies = [
        reply(label(category="Web"), "a", replied_at=at(1)),
        reply(label(tools=["x", "y"]), "a", replied_at=at(2)),
        reply("prose", "a", replied_at=at(3)),
        reply(label(tools=["y"]), "a", provider="cloud_a"),
        reply(label(tools=[]), "b"),
        reply(label(tools=[], maturity="emerging"), "b", provider="cloud_a"),
    ]
    agreement_df = providers.provider_agreement(
        make_df(spark, "model_replies", replies)
    )
    assert collect_sorted_tuples(agreement_df) == [
        ("cloud_a", "local", 2, 1.0, 0.5, 0.75)
    ]


def test_tool_grounding_matches_any_text_field_case_insensitively(spark):
    records = [record(record_id=1, topics=["GHOST-town"]), record(record_id=2)]
    ungrounded_df = providers.find_ungrounded_tools(
        run_failover_labels(spark, records, [reply(label(tools=["Kiln", "Ghost"]))])
    )
    assert collect_sorted_tuples(ungrounded_df) == [("Ghost", 2, 1, 2)]


def test_sparklines_distinguish_zero_mentions_from_missing_days(spark):
    sparklines_df = series.tool_sparklines(
        make_tool_signals_df(spark, a=[2, 2], b=[0]), TODAY, window=2
    )
    assert [row[2:] for row in collect_sorted_tuples(sparklines_df)] == [
        (2, 2.0),
        (None, 2.0),
        (0, 1.0),
        (0, 0.0),
        (None, 0.0),
        (1, 0.5),
    ]


def test_burst_threshold_is_three_times_baseline_mean(spark):
    baseline_ages = [*range(1, 15)] * 2
    assert collect_sorted_tuples(
        series.mention_bursts(
            make_tool_signals_df(
                spark, a=baseline_ages + [0] * 6, b=baseline_ages + [0] * 5
            )
        )
    ) == [("a", TODAY, 6, 2.0)]


def test_turnover_skips_missing_days_and_flags_stale_listings(spark):
    records = [
        record(name, days_ago(age))
        for age, names in {3: "ab", 1: "bc", 0: "cb"}.items()
        for name in names
    ]
    turnover_df = listings.listing_turnover(make_df(spark, "raw_repos", records))
    assert collect_sorted_tuples(
        turnover_df, "previous_date", "entered", "dropped", "stayed", "stale"
    ) == [
        (None, 2, 0, 0, False),
        (days_ago(3), 1, 1, 1, False),
        (days_ago(1), 0, 0, 2, True),
    ]


def test_time_to_trend_ignores_listings_before_creation(spark):
    catalog_rows = [
        {"repo_name": name, "created": days_ago(age)}
        for name, age in (("a", 14), ("b", 13), ("c", 8))
    ]
    signals = [
        signal(days_ago(age), repo_name=name)
        for name, age in (("a", 20), ("a", 12), ("b", 3))
    ]
    cohorts_df = repos.compute_time_to_trend(
        make_df(spark, "repo_catalog", catalog_rows),
        make_df(spark, "tech_signals", signals),
    )
    assert collect_sorted_tuples(cohorts_df) == [(days_ago(14), 3, 2, 1, 6.0)]


def test_calibrated_momentum_is_normalized_across_all_tools(spark):
    rising_row, inactive_row = collect_sorted_tuples(
        compute_calibrated_momentum(
            make_tool_signals_df(spark, a=[0, 0, 20], b=[20, 21]), TODAY
        )
    )
    assert rising_row[1:] == pytest.approx((1, 2, 2.0, 0.378, 3.622), abs=1e-3)
    assert inactive_row[1:] == pytest.approx((0, 2, 0.0, 0.0, 2.631), abs=1e-3)
