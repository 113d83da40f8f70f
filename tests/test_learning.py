"""Test model accuracy on holdout data and check for data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starloom.learning import queries
from starloom.learning.forecast import forecast_volumes
from starloom.learning.scorecard import fit_scorecard
from starloom.learning.scores import score_dispute_risk, score_fraud
from starloom.learning.segments import segment_customers
from starloom.plain_sql import with_shared_ctes
from starloom.sources.dataset import Dataset
from starloom.star import Star
from tests.compare import to_multiset, connect

MEASURES = ["payment_count", "tenure_days", "recency_days"]


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, data_root) -> str:
    return str(data_root / request.param)


def run_reference_query(data_dir: str, statement: str) -> set[tuple]:
    return set(connect(data_dir).sql(with_shared_ctes(statement)).fetchall())


def area_under_curve(scored_pdf: pd.DataFrame, score_col: str) -> float:
    labelled_pdf = scored_pdf.dropna(subset="label")
    positive_ranks = labelled_pdf[score_col].rank()[labelled_pdf.label == 1]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(labelled_pdf) - len(positive_ranks)
    )


def transform_table(star: Star, table: str, transform_fn) -> Star:
    return star.with_tables({table: transform_fn(star.table(table))})


def get_date_keys_since(star: Star, day: date) -> list[int]:
    return [
        key
        for (key,) in to_multiset(
            star.table("tiempo_dim").where(f"fecha >= '{day}'"), "id_tiempo"
        )
    ]


def test_fraud_classifier_separates_fraud_from_other_disputes(spark, data_dir):
    scored_pdf = queries.fraud_classifier(spark, data_dir).toPandas()
    labels_sql = """SELECT chargebacks_id, CASE is_fraud WHEN '1' THEN 1 WHEN '0' THEN 0 ELSE -1 END
        FROM disputed WHERE (payment_date < '2022-01-01') IS NOT TRUE"""
    actual_labels = zip(
        scored_pdf.chargebacks_id, scored_pdf.label.fillna(-1), strict=True
    )
    assert sorted(actual_labels) == sorted(run_reference_query(data_dir, labels_sql))
    assert scored_pdf.fraud_score.between(0, 1).all()
    assert area_under_curve(scored_pdf, "fraud_score") >= 0.75


def test_disputed_payments_get_higher_risk_scores(spark, data_dir):
    scored_pdf = queries.chargeback_risk_scores(spark, data_dir).toPandas()
    labels_sql = """SELECT payment_id, (count(chargebacks_id) > 0)::INT
        FROM paid LEFT JOIN disputed USING (token_customer, amount, currency_code, payment_date)
        WHERE (payment_date < '2022-01-01') IS NOT TRUE GROUP BY payment_id"""
    actual_labels = zip(scored_pdf.payment_id, scored_pdf.label, strict=True)
    assert sorted(actual_labels) == sorted(run_reference_query(data_dir, labels_sql))
    assert scored_pdf.risk_score.between(0, 1).all()
    assert area_under_curve(scored_pdf, "risk_score") >= 0.77


def test_segments_are_compact(spark, data_dir):
    customers_pdf = queries.customer_segments(spark, data_dir).toPandas()
    measures_sql = """SELECT token_customer, count(*), max(payment_date) - min(payment_date),
            max(max(payment_date)) OVER () - max(payment_date)
        FROM paid WHERE token_customer IS NOT NULL AND payment_date IS NOT NULL
        GROUP BY token_customer"""
    assert set(
        customers_pdf.iloc[:, :4].itertuples(index=False)
    ) == run_reference_query(data_dir, measures_sql)

    log_features = np.log1p(customers_pdf[MEASURES].to_numpy())
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    labels = customers_pdf.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == labels).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(points)), labels].sum()
        <= 0.3 * (points**2).sum()
    )


def test_forecast_beats_flat_baseline(spark, data_dir):
    forecast_pdf = queries.daily_volume_forecast(spark, data_dir).toPandas()
    counts_sql = """SELECT currency_code,
            count(*) FILTER (payment_date - DATE '2022-06-03' IN range(28)),
            count(*) FILTER (DATE '2022-06-02' - payment_date IN range(28)) / 28
        FROM paid WHERE currency_code IS NOT NULL
        GROUP BY currency_code HAVING min(payment_date) < '2022-06-03'"""
    totals_pdf = forecast_pdf.groupby("currency_code").agg(
        {"actual_count": "sum", "baseline": "max"}
    )
    assert set(totals_pdf.itertuples()) == run_reference_query(data_dir, counts_sql)
    assert len(forecast_pdf) == 28 * len(totals_pdf)

    errors = (
        forecast_pdf[["forecast_count", "baseline"]]
        .sub(forecast_pdf.actual_count, axis=0)
        .abs()
        .sum()
    )
    max_error_ratio = 0.5 if forecast_pdf.actual_count.sum() >= 5000 else 1.0
    assert errors.forecast_count <= max_error_ratio * errors.baseline


def test_fraud_scores_ignore_holdout_labels(spark, data_root):
    star = Dataset(spark, str(data_root / "sf0.01")).star()
    cutoff = queries.TRAINING_CUTOFF
    masked_label = F.when(
        ~F.col("payment_date").isin(get_date_keys_since(star, cutoff)),
        F.col("is_fraud"),
    )
    masked_star = transform_table(
        star, "fact_chargebacks", lambda df: df.withColumn("is_fraud", masked_label)
    )
    scores, masked_scores = (
        dict(score_fraud(s, cutoff).drop("label").collect())
        for s in (star, masked_star)
    )
    assert scores == pytest.approx(masked_scores)


def test_risk_scores_ignore_future_payments_and_notifications(spark, data_root):
    star = Dataset(spark, str(data_root / "sf0.01")).star()
    cutoff = queries.TRAINING_CUTOFF
    today = date(2022, 3, 1)
    tomorrow = date(2022, 3, 2)

    def is_on_or_after(column: str, day: date):
        return F.col(column).isin(get_date_keys_since(star, day)).eqNullSafe(True)

    # Keep disputes of payments in the training set because they provide the training labels.
    is_future_dispute = is_on_or_after("notification_date", today) & is_on_or_after(
        "payment_date", cutoff
    )
    is_future_payment = is_on_or_after("payment_date", tomorrow)
    as_of_star = transform_table(
        star, "fact_chargebacks", lambda df: df.where(~is_future_dispute)
    )
    as_of_star = transform_table(
        as_of_star, "fact_payments", lambda df: df.where(~is_future_payment)
    )
    scores, as_of_scores = (
        dict(score_dispute_risk(s, cutoff).drop("label").collect())
        for s in (star, as_of_star)
    )
    assert 100 < len(as_of_scores) < len(scores)
    assert {
        payment_id: scores[payment_id] for payment_id in as_of_scores
    } == pytest.approx(as_of_scores)


def test_forecast_ignores_actuals_in_forecast_horizon(spark, data_root):
    star = Dataset(spark, str(data_root / "sf0.01")).star()
    start = queries.FIRST_FORECAST_DAY
    is_before_start = ~F.col("payment_date").isin(get_date_keys_since(star, start))
    as_of_star = transform_table(
        star, "fact_payments", lambda df: df.where(is_before_start)
    )
    forecast, as_of_forecast = (
        to_multiset(forecast_volumes(s, start).drop("actual_count"))
        for s in (star, as_of_star)
    )
    assert forecast == as_of_forecast


def test_models_return_valid_results_for_edge_cases(spark, odd_dir):
    star = Dataset(spark, odd_dir).star()
    cutoff = date(2023, 1, 1)
    for scored_df in (score_fraud(star, cutoff), score_dispute_risk(star, cutoff)):
        scores = [row[-1] for row in scored_df.collect()]
        assert len(set(scores)) > 1
        assert all(0 <= score <= 1 for score in scores)
    assert all(
        0 <= row.forecast_count < 1e3
        for row in forecast_volumes(star, cutoff).collect()
    )
    assert {row.segment for row in segment_customers(star).collect()} <= set(range(5))
    single_customer_star = transform_table(
        star, "fact_payments", lambda df: df.where("token_customer = 'guest'")
    )
    assert to_multiset(segment_customers(single_customer_star), "segment") == {(0,): 1}


@pytest.mark.parametrize(
    ("feature", "low", "high"), [("0", 0.2, 0.3), ("label", 0.0, 1.0)]
)
def test_scorecard_handles_constant_and_perfectly_predictive_features(
    spark, feature, low, high
):
    labels_df = spark.range(200).selectExpr("bigint(id % 4 = 0) AS label")
    train_df = labels_df.selectExpr(
        "label", f"string({feature}) AS kind", f"double({feature}) AS size"
    )
    scored_df = fit_scorecard(train_df, ["kind"], ["size"]).score(train_df, "score")
    scores = dict(scored_df.select("label", "score").collect())
    assert low < scores[0] < low + 0.1
    assert high - 0.1 < scores[1] < high


def test_scorecard_preserves_rare_bin_signal_at_high_cardinality(spark):
    train_df = spark.range(2100 * 40 + 39).selectExpr(
        "string(id div 40) AS kind", "bigint(id % 10 = 0 OR id div 40 = 2100) AS label"
    )
    scored_df = fit_scorecard(train_df, ["kind"], []).score(
        train_df.select("kind").distinct(), "score"
    )
    scores = dict(scored_df.collect())
    assert scores.pop("2100") > 0.9
    assert max(scores.values()) < 0.11
