"""Delivery time and cancellation risk models, using features known at order placement.

Both models are linear in a handful of features. Id columns use smoothed target encoding, so the
regression stays small regardless of the number of customers and drivers.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan,
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    hour,
    lit,
    percentile_approx,
    sqrt,
    when,
)

from orderlake.functions.columns import present, sum_of
from orderlake.functions.orders import (
    DELIVERY_MINUTES_RANGE,
    is_cancelled,
    is_delivered,
    placed_orders,
)
from orderlake.models.places import COORDINATES, with_distance, zone_centres
from orderlake.operators.sizes import materialize_if_large
from orderlake.operators.skew import join_per_key
from orderlake.session import create_literal_df
from orderlake.sources.scratch import materialize
from orderlake.sources.store import Store

# Order columns used as inputs by the two models.
ORDER_PLACEMENT_COLUMNS = (
    "order_timestamp",
    "customer_id",
    "driver_id",
    "restaurant_id",
    "zone_id",
    "payment_method_id",
    "driver_rating",
    "delivery_fee",
    *COORDINATES,
)

_RIDGE_PENALTY = 0.001

# Conservative size estimate for one id and its target encoding statistics.
_BYTES_PER_ID = 100

# Fallback cancellation probability when there is no training data.
DEFAULT_CANCEL_RATE = 0.1


def _clip(value: Column, lower: float, upper: float) -> Column:
    return (
        when(value < lower, float(lower))
        .when(value > upper, float(upper))
        .otherwise(value)
    )


@dataclass(frozen=True)
class OrderModel:
    """A linear model that scores orders with a ``placed_at`` column.

    ``ranges`` holds each numeric feature's 1st, 50th and 99th training percentiles. They centre
    and scale an arctangent transform, which is monotonic but limits the influence of outliers;
    nulls are imputed with the median. ``levels`` holds one target encoding table per id column,
    with each id's row count and summed deviation from the mean label.
    """

    centres: DataFrame
    ranges: Mapping[str, Sequence[float]]
    levels: Mapping[str, DataFrame]
    prior_rows: float
    weights: Sequence[float] = ()
    intercept: float = 0.0
    join: Callable[..., DataFrame] = join_per_key

    def narrowed_to(self, batch: DataFrame) -> "OrderModel":
        """Return a model for one batch, with lookups filtered to its ids if the batch is small."""
        broadcast_threshold = batch.sparkSession._jconf.autoBroadcastJoinThreshold()
        can_broadcast = batch.count() * _BYTES_PER_ID <= broadcast_threshold
        batch_keys = batch.withColumn("hour", hour("placed_at"))

        def join_lookup(df: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
            if can_broadcast:
                lookup = broadcast(
                    lookup.join(broadcast(batch_keys.select(*keys)), keys, "left_semi")
                )
            return df.join(lookup, keys, "left")

        return replace(self, join=join_lookup)

    def features(
        self, orders: DataFrame, own_deviation: Column | None = None
    ) -> tuple[DataFrame, list[Column]]:
        """Return the orders joined with the lookup tables, and the feature expressions.

        During training, ``own_deviation`` excludes each order's own label (leave-one-out encoding).
        """
        with_hour = orders.withColumn("hour", hour("placed_at"))
        enriched = with_distance(with_hour, self.centres, self.join)
        features = [
            coalesce(atan(3 * (col(name) - median) / (p99 - p01 or 1)), lit(0.0))
            for name, (p01, median, p99) in self.ranges.items()
        ]
        for name, encoding in self.levels.items():
            enriched = self.join(enriched, encoding, [name])
            count = col(f"{name}_rows")
            deviation = col(f"{name}_deviation")
            if own_deviation is not None:
                count = count - 1
                deviation = deviation - own_deviation
            features.append(coalesce(deviation / (count + self.prior_rows), lit(0.0)))
        return enriched, features

    def score(self, orders: DataFrame) -> DataFrame:
        """Add a non-null ``score`` column. Unseen ids fall back to the global mean."""
        enriched, features = self.features(orders)
        terms = (
            feature * weight
            for feature, weight in zip(features, self.weights, strict=True)
        )
        return enriched.select(
            *orders.columns, (sum_of(terms) + self.intercept).alias("score")
        )

    def save(self, store: Store, name: str) -> None:
        """Save the model as tables prefixed with ``name``, which must not already exist."""
        if store.exists(name):
            raise ValueError(f"there is a model {name} already")
        tables = {"centres": self.centres, **self.levels}
        store.replace_all({f"{name}__{suffix}": df for suffix, df in tables.items()})
        params = {
            key: vars(self)[key]
            for key in ("ranges", "prior_rows", "weights", "intercept")
        }
        params_json = json.dumps({**params, "levels": list(self.levels)})
        store.replace(
            name, create_literal_df(store.spark, [[params_json]], "parameters string")
        )

    @classmethod
    def load(cls, store: Store, name: str) -> "OrderModel":
        """Load a saved model from the store."""
        params = json.loads(store.read(name).first().parameters)
        encodings = {key: store.read(f"{name}__{key}") for key in params.pop("levels")}
        return cls(centres=store.read(f"{name}__centres"), levels=encodings, **params)


def _fit(
    orders: DataFrame,
    label: Column,
    ids: Sequence[str],
    numbers: Sequence[str],
    prior_rows: float,
    estimator: Estimator,
) -> OrderModel | None:
    input_cols = dict.fromkeys(["placed_at", "zone_id", *COORDINATES, *ids, *numbers])
    train = materialize(orders.select(*input_cols, label.cast("double").alias("label")))
    centres = materialize(zone_centres(train))

    numeric_cols = [*numbers, "distance"]
    percentile_aggs = (
        percentile_approx(name, [0.01, 0.5, 0.99], 1000) for name in numeric_cols
    )
    label_mean, *ranges = (
        with_distance(train, centres).agg(avg("label"), *percentile_aggs).first()
    )
    if label_mean is None:
        return None

    deviation = col("label") - label_mean
    with_hour = train.withColumn("hour", hour("placed_at"))
    encodings = {
        name: materialize_if_large(
            with_hour.groupBy(name).agg(
                F.count("*").alias(f"{name}_rows"),
                F.sum(deviation).alias(f"{name}_deviation"),
            )
        )
        for name in (*ids, "hour")
    }
    valid_ranges = {
        name: bounds
        for name, bounds in zip(numeric_cols, ranges, strict=True)
        if bounds
    }
    model = OrderModel(centres, valid_ranges, encodings, prior_rows)

    enriched, features = model.features(train, own_deviation=deviation)
    examples = materialize(enriched.select("label", array(*features).alias("features")))
    fitted = estimator.fit(examples.withColumn("features", array_to_vector("features")))
    weights = fitted.coefficients.toArray().tolist()
    return replace(model, weights=weights, intercept=fitted.intercept)


def filter_timed_deliveries(orders: DataFrame) -> DataFrame:
    """Return delivered orders with a valid delivery time, for training or evaluation."""
    is_in_range = col("delivery_time_minutes").between(*DELIVERY_MINUTES_RANGE)
    return placed_orders(orders.filter(is_delivered() & is_in_range))


def fit_delivery_time(deliveries: DataFrame) -> OrderModel | None:
    """Fit a model on the output of ``filter_timed_deliveries``, or return None if it is empty.

    The label is the square root of the minutes, to reduce the influence of very slow deliveries.
    """
    return _fit(
        deliveries,
        label=sqrt("delivery_time_minutes"),
        ids=["zone_id", "driver_id"],
        numbers=["delivery_fee", "driver_rating"],
        prior_rows=5,
        estimator=LinearRegression(solver="normal", regParam=_RIDGE_PENALTY),
    )


def predict_delivery_time(model: OrderModel | None, orders: DataFrame) -> DataFrame:
    """Add a ``predicted_minutes`` column, which is null only if ``model`` is None."""
    if model is None:
        return orders.withColumn("predicted_minutes", lit(None).cast("double"))
    minutes = _clip(col("score") * F.abs("score"), *DELIVERY_MINUTES_RANGE)
    return model.score(orders).withColumn("predicted_minutes", minutes).drop("score")


def filter_finalized_orders(orders: DataFrame) -> DataFrame:
    """Return orders with a non-null status, for training or evaluating the cancellation model."""
    return placed_orders(orders.filter(present("order_status_id")))


def fit_cancellation_risk(finalized_orders: DataFrame) -> OrderModel | None:
    """Fit a model on the output of ``filter_finalized_orders``, or return None if it is empty."""
    return _fit(
        finalized_orders,
        label=is_cancelled(),
        ids=["customer_id", "restaurant_id", "payment_method_id"],
        numbers=["delivery_fee"],
        prior_rows=40,
        estimator=LogisticRegression(
            family="binomial", regParam=_RIDGE_PENALTY, tol=1e-5
        ),
    )


def predict_cancellation_risk(model: OrderModel | None, orders: DataFrame) -> DataFrame:
    """Add a non-null ``cancel_probability`` column."""
    if model is None:
        return orders.withColumn("cancel_probability", lit(DEFAULT_CANCEL_RATE))
    probability = 1 / (1 + exp(-col("score")))
    return (
        model.score(orders).withColumn("cancel_probability", probability).drop("score")
    )
