"""Test models and sketches against held-out orders, exact results and simulated effects."""

import random
import re
from concurrent.futures import Future

import numpy as np
import pandas as pd
import pytest

from orderlake.analytics.customers import identity_clusters
from orderlake.catalog import QUERIES
from orderlake.models import outcomes
from orderlake.models.customers import estimate_discount_uplift
from orderlake.models.ratings import fit_rating_factors
from orderlake.schemas import MESSAGE_KEY, ORDER_COLUMNS
from orderlake.sources.tables import InputTables
from tests.comparing import assert_same_rows
from tests.samples import order, make_orders_df


class Case:
    """Expose one folder's input tables and named query results as pandas DataFrames."""

    def __init__(
        self, spark, folder: str, results: dict[str, Future], is_realistic: bool
    ):
        self.spark, self.folder = spark, folder
        self.results = results
        self.is_realistic = is_realistic
        orders_pdf = self.table("bulk_orders")
        text = orders_pdf.order_timestamp.fillna("")
        valid_text = text.where(
            text.str.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d(\.\d{1,6})?")
        )
        self.orders = orders_pdf.assign(
            placed=pd.to_datetime(valid_text, format="ISO8601", errors="coerce")
        )
        self.delivered = self.orders[orders_pdf.order_status_id == 1]

    def table(self, name: str) -> pd.DataFrame:
        return pd.read_parquet(f"{self.folder}/{name}.parquet")

    def run(self, name: str) -> pd.DataFrame:
        return self.results[name].result()


def run_query(spark, folder: str, name: str) -> pd.DataFrame:
    return QUERIES[name](spark, folder).toArrow().to_pandas()


@pytest.mark.parametrize(
    "training", [[], [order()], [order(), order(order_status_id=2)]]
)
def test_predictions_handle_null_features_and_minimal_training_data(spark, training):
    train_df = make_orders_df(spark, training)
    null_order = {
        **dict.fromkeys(ORDER_COLUMNS),
        "order_timestamp": "2025-03-05T01:00:00",
    }
    test_df = outcomes.placed_orders(
        make_orders_df(spark, [null_order, order(delivery_fee=1e300)])
    )
    time_model = outcomes.fit_delivery_time(outcomes.filter_timed_deliveries(train_df))
    minutes = [
        row.predicted_minutes
        for row in outcomes.predict_delivery_time(time_model, test_df).collect()
    ]
    assert minutes == pytest.approx([15, 15] if training else [None, None])
    risk_model = outcomes.fit_cancellation_risk(
        outcomes.filter_finalized_orders(train_df)
    )
    scored_df = outcomes.predict_cancellation_risk(risk_model, test_df)
    assert all(0 <= row.cancel_probability <= 1 for row in scored_df.collect())


def test_loaded_model_matches_fitted_model_predictions(spark, awkward_tables, store):
    deliveries_df = outcomes.filter_timed_deliveries(
        InputTables(spark, awkward_tables).orders()
    )
    fitted_model = outcomes.fit_delivery_time(deliveries_df)
    fitted_model.save(store, "timing")
    loaded_model = outcomes.OrderModel.load(store, "timing")
    assert_same_rows(
        loaded_model.score(deliveries_df), fitted_model.score(deliveries_df)
    )
    with pytest.raises(ValueError, match="already"):
        fitted_model.save(store, "timing")


def test_stream_order_scoring_outperforms_baseline(spark, sample_tables):
    scores_pdf = run_query(spark, sample_tables, "stream_order_scoring")
    live_pdf = (
        outcomes.placed_orders(QUERIES["order_parse"](spark, sample_tables))
        .toArrow()
        .to_pandas()
    )
    joined_pdf = scores_pdf.merge(live_pdf, on=list(MESSAGE_KEY), validate="1:1")
    assert len(joined_pdf) == len(live_pdf)
    timed_pdf = joined_pdf[joined_pdf.delivery_time_minutes.between(1, 180)]
    actual_minutes = timed_pdf.delivery_time_minutes
    baseline_mae = (actual_minutes - actual_minutes.median()).abs().mean()
    assert (
        actual_minutes - timed_pdf.predicted_minutes
    ).abs().mean() <= 0.8 * baseline_mae
    mean_risk = joined_pdf.groupby(
        joined_pdf.order_status_id == 2
    ).cancel_probability.mean()
    assert mean_risk[True] > 1.3 * mean_risk[False]


def test_rating_factors_are_null_without_unique_fit(spark):
    def make_orders(cuisine_id: int, count: int, **overrides) -> list[dict]:
        features = (
            {
                "prep_time_minutes": i,
                "delivery_time_minutes": i * i,
                "discount": i % 3 / 10,
            }
            for i in range(1, count + 1)
        )
        return [
            order(cuisine_id=cuisine_id, **{**fields, **overrides})
            for fields in features
        ]

    collinear = [
        {**row, "discount": row["prep_time_minutes"] / 10} for row in make_orders(3, 12)
    ]
    orders_df = make_orders_df(
        spark,
        make_orders(1, 9)
        + make_orders(2, 12, discount=0.1)
        + collinear
        + make_orders(4, 10),
    )
    nulls = [None] * 5
    assert_same_rows(
        fit_rating_factors(orders_df, spark.range(5).toDF("cuisine_id")),
        [
            (1, 9, *nulls),
            (2, 12, *nulls),
            (3, 12, *nulls),
            (4, 10, 4.0, 0.0, 0.0, 0.0, None),
        ],
    )


def test_identity_clusters_link_accounts_by_normalised_contacts_of_same_type(spark):
    contacts = [
        ("a", " ZOË@mail.example ", "n/a"),
        ("b", "zoë@mail.example", "(999) 1"),
        ("c", " ", "999-1"),
        ("d", "9991", "none"),
        ("e", "\tzoë@mail.example", None),
    ]
    orders = [
        order(customer_id=c, customer_email=email, customer_phone=p)
        for c, email, p in contacts
    ]
    expected = [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]
    assert_same_rows(identity_clusters(make_orders_df(spark, orders)), expected)


def test_uplift_recovers_true_effects_despite_confounding_by_spend(spark):
    rng = random.Random(5)
    true_effects = {f"c{i}": rng.choice([0.0, 10.0]) for i in range(300)}
    orders = [order(customer_id="new", discount=0.0)]
    for customer_id, effect in true_effects.items():
        baseline_spend = rng.uniform(30, 70)
        for _ in range(rng.randint(4, 30)):
            is_treated = rng.random() < (baseline_spend - 25) / 50
            cost = round(baseline_spend + effect * is_treated + rng.gauss(0, 6), 2)
            orders.append(
                order(
                    customer_id=customer_id, food_cost=cost, discount=4.0 * is_treated
                )
            )
    uplift_pdf = (
        estimate_discount_uplift(make_orders_df(spark, orders))
        .toArrow()
        .to_pandas()
        .set_index("customer_id")
    )
    assert uplift_pdf.uplift["new"] == pytest.approx(5, abs=2)

    uplift_pdf = uplift_pdf.assign(truth=pd.Series(true_effects)).dropna()
    error = uplift_pdf.uplift - uplift_pdf.truth
    assert abs(error.mean()) < 0.7
    assert (error**2).mean() < (
        (uplift_pdf.observed_lift - uplift_pdf.truth) ** 2
    ).mean()
    assert (error.abs() < 2 * uplift_pdf.uplift_std_error).mean() > 0.9
    assert uplift_pdf[uplift_pdf.worth_an_offer].truth.mean() > 9
