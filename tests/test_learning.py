"""Evaluate the trained models on held-out signals."""

from collections import Counter
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from stacktide.learning.forecast import forecast_mentions
from stacktide.learning.staying import FEATURE_COLUMNS, build_daily_features
from stacktide.learning.themes import discover_themes
from stacktide.plans import learning
from stacktide.plans.shared_sql import CATEGORY_LIST, MENTIONS, TIER_LIST
from stacktide.schemas import CATEGORIES
from tests.awkward import CATALOG, SIGNALS, record, signal
from tests.support import (
    TODAY,
    days_ago,
    collect_dicts,
    make_df,
    read_rows,
    run_sql,
    sample_dir,
    collect_sorted_tuples,
    write_tables,
)

TRAIN_FILTER = "scraped_date < DATE '2024-04-01'"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    sample_path = sample_dir("sf0.01")
    return write_tables(
        tmp_path_factory.mktemp("learning"),
        tech_signals=read_rows(sample_path, "tech_signals") + SIGNALS,
        repo_catalog=read_rows(sample_path, "repo_catalog") + CATALOG,
    )


def evaluate_on_holdout(predictions, input_dir, label_col, allowed_labels):
    """Return a correctness flag per holdout prediction and the majority-class baseline accuracy."""

    def get_most_frequent_labels(date_filter):
        labels_sql = f"""SELECT repo_name, {label_col} FROM tech_signals WHERE {date_filter} AND {label_col} IN {allowed_labels}
                    GROUP BY ALL ORDER BY count(*), {label_col} DESC"""
        return {
            row["repo_name"]: row[label_col] for row in run_sql(labels_sql, input_dir)
        }

    unlabelled_repos = {
        row["repo_name"] for row in read_rows(input_dir, "repo_catalog")
    } - set(get_most_frequent_labels(TRAIN_FILTER))
    assert sorted(row["repo_name"] for row in predictions) == sorted(unlabelled_repos)
    holdout_labels = {
        name: label
        for name, label in get_most_frequent_labels(f"NOT {TRAIN_FILTER}").items()
        if name in unlabelled_repos
    }
    is_correct = [
        row[label_col] == holdout_labels[row["repo_name"]]
        for row in predictions
        if row["repo_name"] in holdout_labels
    ]
    return is_correct, max(Counter(holdout_labels.values()).values()) / len(
        holdout_labels
    )


def test_category_labeler(spark, folder):
    predictions = collect_dicts(learning.learn_category_labeler(spark, folder))
    is_correct, baseline_accuracy = evaluate_on_holdout(
        predictions, folder, "category", CATEGORY_LIST
    )
    assert np.mean(is_correct) >= baseline_accuracy + 0.3
    assert np.mean([row["probability"] for row in predictions]) == pytest.approx(
        np.mean(is_correct), abs=0.1
    )


def test_maturity_labeler(spark, folder):
    predictions = collect_dicts(learning.learn_maturity_labeler(spark, folder))
    is_correct, baseline_accuracy = evaluate_on_holdout(
        predictions, folder, "maturity", TIER_LIST
    )
    assert np.mean(is_correct) >= baseline_accuracy + 0.2


def test_holdout_signals_do_not_leak_into_training(spark, tmp_path):
    signals = [
        signal(date(2024, 4, 1), ["late"], category="Mobile"),
        signal(None, ["undated"]),
    ]
    signals.append(
        signal(date(2024, 3, 31), ["early", None], repo_name="", category="Games")
    )
    input_dir = write_tables(tmp_path, tech_signals=signals, repo_catalog=CATALOG)
    predictions = collect_dicts(learning.learn_category_labeler(spark, input_dir))
    assert [row["probability"] for row in predictions] == pytest.approx(
        [1 / len(CATEGORIES)] * len(CATALOG)
    )
    suggestions = collect_sorted_tuples(
        learning.learn_tool_tagger(spark, input_dir), "place", "tool"
    )
    assert suggestions == [(1, "early")] * (len(CATALOG) - 1)


def test_tagger_beats_language_fallback(spark, folder):
    suggestions = {}
    for name, rank, tool in collect_sorted_tuples(
        learning.learn_tool_tagger(spark, folder)
    ):
        suggestions.setdefault(name, {})[tool] = rank
    assert all(list(ranks.values()) == [1, 2, 3] for ranks in suggestions.values())
    tagged_sql = f"(FROM {MENTIONS} WHERE {TRAIN_FILTER})"
    untagged_repos = run_sql(
        f"FROM repo_catalog ANTI JOIN {tagged_sql} USING (repo_name)", folder
    )
    assert set(suggestions) == {row["repo_name"] for row in untagged_repos}

    holdout_pairs = {
        (row["repo_name"], row["tool"])
        for row in run_sql(f"FROM {MENTIONS} WHERE NOT {TRAIN_FILTER}", folder)
    }
    baseline_hits = 0
    for row in untagged_repos:
        name, language, topics = row["repo_name"], row["language"], row["topics"] or []
        fallback = [language] if language else topics[:3] or name.split("/")[-1:]
        baseline_hits += sum((name, tool) in holdout_pairs for tool in fallback)
    hits = sum(
        (name, tool) in holdout_pairs
        for name, tools in suggestions.items()
        for tool in tools
    )
    assert hits >= 1.5 * baseline_hits


def test_forecast_beats_historical_mean_baseline(spark, folder):
    history_filter = "scraped_date < DATE '2024-04-23'"
    actuals = f"""
    SELECT tool, count(*) FILTER ({history_filter}) AS past_mentions,
           count(*) FILTER (NOT {history_filter} AND scraped_date <= DATE '{TODAY}') AS actual,
           (SELECT count(DISTINCT scraped_date) FROM tech_signals WHERE {history_filter}) AS days
    FROM {MENTIONS} GROUP BY tool HAVING past_mentions >= 20"""
    actuals = pd.DataFrame(run_sql(actuals, folder))
    forecasts = learning.forecast_tool_mentions(spark, folder).toPandas()
    joined = actuals.merge(forecasts, on=["tool", "past_mentions"])
    assert len(joined) == len(actuals) == len(forecasts)
    baseline_error = (
        (joined.past_mentions * 7 / joined.days - joined.actual).abs().sum()
    )
    assert (joined.forecast - joined.actual).abs().sum() <= 0.85 * baseline_error


def test_forecast_ignores_missing_days_single_outlier_and_future_data(spark):
    rows = [signal(days_ago(days), ["steady"] * 3) for days in range(1, 40) if days % 3]
    outliers = [signal(day, ["steady"] * 500) for day in (days_ago(2), TODAY)]
    signals_df = make_df(spark, "tech_signals", rows + outliers)
    assert forecast_mentions(signals_df, TODAY).first().forecast == pytest.approx(21)


def test_forecast_does_not_clip_moderate_peak(spark):
    rows = [signal(days_ago(days), ["flat", "peaked"] * 3) for days in range(1, 30)]
    signals_df = make_df(
        spark, "tech_signals", [*rows, signal(days_ago(1), ["peaked"] * 3)]
    )
    (_, flat_forecast), (_, peaked_forecast) = collect_sorted_tuples(
        forecast_mentions(signals_df, TODAY), "tool", "forecast"
    )
    assert peaked_forecast > flat_forecast + 0.5


def test_still_trending_auc_beats_chance(spark, folder):
    predictions = learning.predict_still_trending(spark, folder).toPandas()
    repo_days = {
        (row["repo_name"], row["scraped_date"])
        for row in read_rows(folder, "tech_signals")
    }
    assert sorted(
        zip(predictions.repo_name, predictions.scraped_date, predictions.stayed)
    ) == sorted(
        (name, day, (name, date.fromordinal(day.toordinal() + 1)) in repo_days)
        for name, day in repo_days
        if name is not None and day and days_ago(7) <= day < TODAY
    )
    positive_scores = predictions.probability[predictions.stayed].to_numpy()
    negative_scores = predictions.probability[~predictions.stayed].to_numpy()
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.7


def test_daily_features_do_not_leak_future_data(spark):
    rows = [
        signal(days_ago(days), stars_today=stars)
        for days, stars in enumerate((900, 7, 5, None))
    ]

    def collect_features(input_rows):
        return collect_sorted_tuples(
            build_daily_features(make_df(spark, "tech_signals", input_rows)),
            "scraped_date",
            *FEATURE_COLUMNS,
        )

    assert collect_features(rows)[:3] == collect_features(rows[1:])


def test_trend_shapes_have_low_within_cluster_variance(spark, folder):
    weekly_mentions_sql = f"""SELECT tool, (scraped_date - DATE '2024-02-06') // 7 AS week FROM {MENTIONS}
                WHERE scraped_date BETWEEN DATE '2024-02-06' AND DATE '{TODAY}'"""
    counts = (
        pd.DataFrame(run_sql(weekly_mentions_sql, folder))
        .value_counts()
        .unstack(fill_value=0)
    )
    counts = counts[counts.sum(axis=1) >= 30].sort_index()
    clustered = (
        learning.cluster_trend_shapes(spark, folder)
        .toPandas()
        .set_index("tool")
        .sort_index()
    )
    assert clustered.mentions.to_dict() == counts.sum(axis=1).to_dict()

    shapes = counts.div(counts.sum(axis=1), axis=0)
    centroids = shapes.groupby(clustered.cluster).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = np.linalg.norm(
        shapes.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(clustered.distance) == pytest.approx(
        distances[np.arange(len(shapes)), clustered.cluster]
    )
    assert (distances.argmin(axis=1) == clustered.cluster).mean() >= 0.95
    assert (clustered.distance**2).sum() <= 0.7 * (
        (shapes - shapes.mean()) ** 2
    ).to_numpy().sum()


def test_themes_split_categories_and_ignore_common_words(spark):
    theme_specs = [
        ("tensor", "AI/ML", 0),
        ("speech", "AI/ML", 20),
        ("form", "Web", 1),
        ("page", "Web", 60),
    ]
    signals = [
        signal(
            days_ago(age_days),
            repo_name=f"{word}/{n}",
            category=category,
            use_case=f"A fast {word} tool",
        )
        for word, category, age_days in theme_specs
        for n in range(4)
    ]
    signals.append(signal(repo_name="no/text", category="Web", use_case=None))
    records = [record("only/readme", readme_snippet="All about SPEECH, fast.")]
    themes_df = discover_themes(
        make_df(spark, "tech_signals", signals),
        make_df(spark, "raw_repos", records),
        TODAY,
    )
    assert collect_sorted_tuples(themes_df, "theme", "category", "repos", "rising") == [
        (None, "Web", 1, True),
        ("form", "Web", 4, True),
        ("page", "Web", 4, None),
        ("speech", "AI/ML", 5, False),
        ("tensor", "AI/ML", 4, True),
    ]


def test_themes_group_related_words_and_include_rare_rising_theme(spark):
    rng = random.Random(3)
    theme_specs = [
        ("vision", "AI/ML", 60, 150, 20),
        ("audio", "AI/ML", 60, 150, 20),
        ("css", "Web", 8, 300, 20),
    ]
    theme_specs.append(("qubit", "Data", 3, 4, 0))
    signals = []
    for stem, category, vocab_size, num_repos, age_days in theme_specs:
        for n in range(num_repos):
            text = " ".join(
                f"{stem}{word_id}"
                for word_id in rng.sample(range(vocab_size), min(vocab_size, 20))
            )
            signals.append(
                signal(
                    days_ago(age_days),
                    repo_name=f"{stem}/{n}",
                    category=category,
                    use_case=text,
                )
            )
    records_df = make_df(spark, "raw_repos", [record("never/labelled")])
    themes = collect_dicts(
        discover_themes(make_df(spark, "tech_signals", signals), records_df, TODAY)
    )
    actual = {
        (row["theme"] or "").rstrip("0123456789"): (
            row["words"],
            row["repos"],
            row["rising"],
        )
        for row in themes
    }
    assert len(themes) == 5 and actual.pop("") == (None, 1, None)
    assert actual == {
        stem: (vocab_size, num_repos, age_days == 0)
        for stem, _, vocab_size, num_repos, age_days in theme_specs
    }
