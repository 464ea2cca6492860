"""Tests for the statistical models, evaluated on held-out data or against a reference solution."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from deskpulse.learning import forecast, queries
from deskpulse.learning.ratings import RiskModel
from deskpulse.learning.remarks import ThemeModel, cluster_remarks
from tests.comparison import assert_same_rows, run_sql
from tests.rows import collect_columns, conversation, make_rating_payload, write_tables

RISK_COLUMNS = "frt_seconds long, tag_names array<string>, segment string, is_csat_negative boolean"


@pytest.fixture(scope="module")
def large(samples):
    return str(samples / "sf0.1")


def compute_auc(scores: list[float], labels: list[bool]) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_risk_model_is_calibrated_beats_frt_baseline_and_reloads(
    spark, large, tmp_path
):
    risks = dict(
        collect_columns(
            queries.negative_csat_model(spark, large, str(tmp_path / "model")),
            "conversation_id",
            "risk",
        )
    )
    holdout_clause = "FROM inbound_support_conversations WHERE conversation_created_at >= '2022-02-01'"
    baseline_sql = f"SELECT frt_bucket, avg(is_csat_negative::INT) {holdout_clause.replace('>=', '<')} GROUP BY ALL"
    holdout_rows = run_sql(
        large, f"SELECT conversation_id, frt_bucket, is_csat_negative {holdout_clause}"
    )
    assert risks.keys() == {row[0] for row in holdout_rows}

    ids, buckets, labels = zip(*(row for row in holdout_rows if row[2] is not None))
    scores = list(map(risks.get, ids))
    baseline = list(map(dict(run_sql(large, baseline_sql)).get, buckets))
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.03)
    assert compute_auc(scores, labels) > compute_auc(baseline, labels)

    unseen_df = spark.createDataFrame(
        [(5, None, None, None), (None, ["new", None], "new", None)], RISK_COLUMNS
    )
    fast_reply_risk, unanswered_risk = collect_columns(
        RiskModel.load(tmp_path / "model").score(unseen_df), "risk"
    )
    assert 0 < fast_reply_risk < unanswered_risk < 1


@pytest.mark.parametrize(("outcome", "risk"), [(True, 1.0), (False, 0.0), (None, None)])
def test_risk_model_handles_single_class_or_unlabeled_training_data(
    spark, outcome, risk
):
    train_df = spark.createDataFrame([(5, None, None, outcome)], RISK_COLUMNS)
    assert collect_columns(RiskModel.train(train_df).score(train_df), "risk") == [risk]


def test_risk_model_scores_in_session_with_observed_metrics(spark):
    session = spark.newSession()
    session.range(1).observe(Observation(), count("*")).collect()
    train_df = session.createDataFrame(
        [(5, None, None, True), (5, None, None, False)], RISK_COLUMNS
    )
    assert collect_columns(
        RiskModel.train(train_df).score(train_df), "risk"
    ) == pytest.approx([0.5, 0.5])


@pytest.mark.parametrize("helpdesk", ["messy", "large"])
def test_odds_ratios_match_newton_method_solution(spark, request, helpdesk):
    data_dir = request.getfixturevalue(helpdesk)
    sql = """
        SELECT ['intercept', 'bucket:' || frt_bucket, if(is_priority, 'priority', NULL)]
            || ['tag:' || tag FOR tag IN ifnull(tag_names, [])], is_csat_negative
        FROM inbound_support_conversations WHERE has_csat"""
    features, labels = zip(*run_sql(data_dir, sql))
    feature_names = sorted({name for row in features for name in row if name})
    x = np.array([[name in row for name in feature_names] for row in features], float)
    y = np.array(labels, float)
    penalty = np.diag([float(name != "intercept") for name in feature_names])
    weights = np.zeros(len(feature_names))
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            (x.T * p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ weights
        )

    actual = sorted(queries.negative_rating_odds(spark, data_dir).collect())
    assert [row[:3] for row in actual] == list(zip(feature_names, x.sum(axis=0), y @ x))
    assert [row.odds_ratio for row in actual] == pytest.approx(
        np.exp(weights), rel=1e-4
    )


def test_theme_model_beats_majority_baseline_and_ignores_case(spark, large, tmp_path):
    rows = queries.remark_theme_classifier(
        spark, large, str(tmp_path / "model")
    ).collect()
    holdout_rows = [row for row in rows if row.label and not row.is_training]
    majority_count = Counter(row.label for row in holdout_rows).most_common(1)[0][1]
    assert sum(
        row.theme == row.label for row in holdout_rows
    ) >= majority_count + 0.4 * len(holdout_rows)

    # These remarks are synthetic test data.
    remarks_df = spark.createDataFrame(
        [("still a blank page",), ("STILL a Blank PAGE",), ("?",)], "csat_remark string"
    )
    classified_df = ThemeModel.load(tmp_path / "model").classify(remarks_df)
    no_token_theme, uppercase_theme, lowercase_theme = collect_columns(
        classified_df.orderBy("csat_remark"), "theme"
    )
    assert lowercase_theme == uppercase_theme == "bug" and no_token_theme is not None


def test_theme_model_uses_rare_tokens_in_large_vocabulary(spark):
    # Synthetic data: 300,000 tokens occur twice in each theme, and each theme has one unique token that occurs once.
    filler_expr = "array_join(transform(sequence(1, 1000), n -> concat('w', id div 4, 'x', n)), ' ')"
    filler_df = spark.range(600).selectExpr(
        f"{filler_expr} AS csat_remark", "IF(id % 2 = 0, 'bug', 'other') AS label"
    )
    model = ThemeModel.train(
        filler_df.union(spark.sql("VALUES ('crash', 'bug'), ('thanks', 'other')"))
    )
    assert model.counts.count() > 300_000
    remarks_df = spark.sql(
        "SELECT explode(array('a crash', 'many thanks')) AS csat_remark"
    )
    assert dict(model.classify(remarks_df).collect()) == {
        "a crash": "bug",
        "many thanks": "other",
    }


def test_theme_model_uses_latest_label(spark, messy):
    sql = """
        SELECT conversation_id,
            first(theme ORDER BY labeled_at DESC NULLS LAST, theme) FILTER (theme IS NOT NULL) AS label,
            label IS NOT NULL AND (any_value(created_at) < '2022-02-01') IS TRUE
        FROM stg_conversations LEFT JOIN remark_labels USING (conversation_id)
        WHERE csat_remark <> '' GROUP BY conversation_id"""
    rows = queries.remark_theme_classifier(spark, messy).collect()
    assert_same_rows([row[:3] for row in rows], run_sql(messy, sql))
    assert {row.theme for row in rows} <= {row.label for row in rows if row.is_training}


def test_clustering_separates_unrelated_remarks(desk_of):
    # These remarks are synthetic test data.
    remarks = ["the invoice total is wrong", "my password reset fails"] * 20 + [
        "unique!"
    ]
    rows = [
        conversation(n, conversation_rating=make_rating_payload(3, remark=remark))
        for n, remark in enumerate(remarks)
    ]
    actual = sorted(
        cluster_remarks(
            desk_of(raw_conversations=rows).conversations, n_subjects=2, n_words=3
        ).collect()
    )
    assert {frozenset(row.typical_words) for row in actual[0:40:2]} == {
        frozenset(["invoice", "total", "wrong"])
    }
    assert {frozenset(row.typical_words) for row in actual[1:40:2]} == {
        frozenset(["password", "reset", "fails"])
    }
    assert tuple(actual[40]) == (40, None, None)


def test_clustering_finds_rare_topic_in_large_dataset(spark):
    # These remarks are synthetic test data.
    remark_expr = "IF(id IN (7, 20777), 'rare lost parcel', IF(id % 2 = 0, 'wrong invoice', 'password reset'))"
    df = spark.range(25_000).selectExpr(
        "id AS conversation_id", "NULL AS created_at", f"{remark_expr} AS csat_remark"
    )
    cluster_sizes_df = (
        cluster_remarks(df, n_subjects=3, n_features=256)
        .groupBy("typical_words")
        .count()
    )
    expected = [
        (["lost", "parcel", "rare"], 2),
        (["invoice", "wrong"], 12_500),
        (["password", "reset"], 12_498),
    ]
    assert_same_rows(cluster_sizes_df.collect(), expected)


def test_remark_clusters_align_with_manual_labels(spark, large):
    def compute_purity(clusters: list, themes: list[str]) -> float:
        counts = Counter(zip(clusters, themes))
        return sum(
            max(counts[cluster, theme] for theme in set(themes))
            for cluster in set(clusters)
        ) / len(themes)

    labels = dict(
        run_sql(
            large,
            "SELECT conversation_id, theme FROM remark_labels WHERE theme IS NOT NULL",
        )
    )
    rows = [
        row
        for row in queries.remark_topic_discovery(spark, large).collect()
        if row.conversation_id in labels
    ]
    clusters = [row.subject for row in rows]
    themes = [labels[row.conversation_id] for row in rows]
    assert set(range(12)) <= set(clusters)
    assert (
        compute_purity(clusters, themes)
        > compute_purity(random.Random(0).sample(clusters, len(clusters)), themes)
        + 0.25
    )


def test_account_clusters_have_lower_inertia_than_effort_quintiles(spark, large):
    sql = """
        SELECT account_id, count(*), sum(nb_admin_messages), count(*) FILTER (is_csat_negative)
        FROM conversation_accounts JOIN fct_conversations USING (conversation_id)
        WHERE account_id IS NOT NULL GROUP BY ALL"""
    rows = sorted(
        queries.account_support_profiles(spark, large).collect(),
        key=lambda row: (row[2], row[0]),
    )
    assert_same_rows([row[:4] for row in rows], run_sql(large, sql))

    points = np.log1p([row[1:4] for row in rows])
    profiles = np.array([row.profile for row in rows])
    centroids = np.array(
        [points[profiles == profile].mean(axis=0) for profile in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    baseline_inertia = sum(
        ((quintile - quintile.mean(axis=0)) ** 2).sum()
        for quintile in np.array_split(points, 5)
    )
    assert (squared_distances.argmin(axis=1) == profiles).mean() >= 0.99
    assert squared_distances[np.arange(len(rows)), profiles].sum() < baseline_inertia
    assert list(centroids.sum(axis=1)) == sorted(centroids.sum(axis=1))


def test_forecast_error_is_comparable_to_four_week_mean_baseline(spark, large):
    sql = """
        SELECT series, conversation_created_week, count(*)
        FROM support_conversations, unnest(['all'] || ['tag:' || t FOR t IN list_distinct(ifnull(tag_names, []))])
            s(series)
        WHERE conversation_created_week IS NOT NULL GROUP BY ALL"""
    volumes = defaultdict(
        int, {(series, week): n for series, week, n in run_sql(large, sql)}
    )
    origin = queries.FORECAST_ORIGIN
    known_series = {series for series, week in volumes if week < origin}
    rows = queries.volume_forecast(spark, large).collect()
    weeks = [origin + timedelta(weeks=n) for n in range(13)]
    assert_same_rows(
        [(*row[:2], row.actual) for row in rows],
        [(s, w, volumes[s, w]) for s in known_series for w in weeks],
    )

    baseline = {
        series: np.mean(
            [volumes[series, origin - timedelta(weeks=n)] for n in (1, 2, 3, 4)]
        )
        for series in known_series
    }
    first_month = [row for row in rows if row.week_start_date in weeks[:4]]
    error = sum(abs(row.forecast - row.actual) for row in first_month)
    assert error <= 1.1 * sum(
        abs(baseline[row.series] - row.actual) for row in first_month
    )


def test_constant_series_forecast_is_flat_and_ignores_future_data(spark):
    origin = date(2022, 2, 28)
    weeks = [origin - timedelta(weeks=n) for n in range(1, 11)] * 3 + [origin] * 50
    schema = "conversation_created_week date, is_handled_by_support boolean, tag_names array<string>"
    fact_df = spark.createDataFrame([(week, True, None) for week in weeks], schema)
    assert collect_columns(
        forecast.volume_forecast(fact_df, origin), "forecast"
    ) == pytest.approx([3.0] * 13)


def test_forecast_uses_history_older_than_26_weeks(spark):
    origin = date(2022, 2, 28)
    weeks = [
        origin - timedelta(weeks=n)
        for n in range(1, 105)
        for _ in range(3 if n <= 26 else 30)
    ]
    schema = "conversation_created_week date, is_handled_by_support boolean, tag_names array<string>"
    fact_df = spark.createDataFrame([(week, True, None) for week in weeks], schema)
    assert (
        0
        < min(collect_columns(forecast.volume_forecast(fact_df, origin), "forecast"))
        < 2.7
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.negative_csat_model,
        queries.negative_rating_odds,
        queries.remark_theme_classifier,
        queries.remark_topic_discovery,
        queries.account_support_profiles,
        queries.volume_forecast,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []
