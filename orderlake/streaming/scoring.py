"""Score live orders with models trained on the order history."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.orders import placed_orders
from orderlake.models import outcomes
from orderlake.models.outcomes import OrderModel
from orderlake.plans.silver import parse_orders
from orderlake.schemas import MESSAGE_SCHEMA, MESSAGE_KEY, DOUBLE, STRING, only
from orderlake.session import cached, run_concurrently
from orderlake.sources.store import Store
from orderlake.streaming.runner import for_each_batch

SCORED_ORDERS = "live_order_scores"

# Names under which the scoring job's models are saved in the store.
MODELS = ("model_delivery_time", "model_cancellation_risk")

_SCORES_SCHEMA = (
    only(MESSAGE_SCHEMA, MESSAGE_KEY)
    .add("order_id", STRING)
    .add("predicted_minutes", DOUBLE)
    .add("cancel_probability", DOUBLE)
)


def train_models(history: DataFrame) -> list[OrderModel | None]:
    """Train the delivery time and cancellation models; each is None if it lacks training data."""
    training_tasks = [
        lambda: outcomes.fit_delivery_time(outcomes.filter_timed_deliveries(history)),
        lambda: outcomes.fit_cancellation_risk(
            outcomes.filter_finalized_orders(history)
        ),
    ]
    return run_concurrently(history.sparkSession, training_tasks)


def save_models(history: DataFrame, store: Store) -> None:
    """Train the ``MODELS`` and save them to the store."""
    for name, model in zip(MODELS, train_models(history), strict=True):
        if model:
            model.save(store, name)


def load_models(store: Store) -> list[OrderModel | None]:
    """Load the ``MODELS`` from the store, with None for any that haven't been trained."""
    return [
        OrderModel.load(store, name) if store.exists(name) else None for name in MODELS
    ]


def start_scoring(
    messages: DataFrame,
    delivery_model: OrderModel | None,
    cancellation_model: OrderModel | None,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Append delivery time and cancellation predictions to ``live_order_scores`` as orders arrive.

    Every message with a parseable order timestamp is scored once. Each micro-batch scans the
    model tables for the IDs it needs, without shuffling or copying those tables.
    """
    fields = ("order_id", *outcomes.ORDER_PLACEMENT_COLUMNS)
    orders = placed_orders(parse_orders(messages, fields, keep=MESSAGE_KEY))
    store.declare(SCORED_ORDERS, _SCORES_SCHEMA)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            batch_delivery_model, batch_cancellation_model = (
                model and model.narrowed_to(batch)
                for model in (delivery_model, cancellation_model)
            )
            with_delivery_time = outcomes.predict_delivery_time(
                batch_delivery_model, batch
            )
            scored = outcomes.predict_cancellation_risk(
                batch_cancellation_model, with_delivery_time
            )
            store.append(
                SCORED_ORDERS, scored.select(*_SCORES_SCHEMA.names), str(batch_id)
            )

    return for_each_batch(orders, store, SCORED_ORDERS, score_batch, every)
