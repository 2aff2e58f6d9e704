"""Customer analytics: contact history, RFM scoring, retention and identity resolution.

Guest checkout is a single account with a large share of all orders, so ``customer_id`` is heavily
skewed. These transforms avoid sorting or joining all of a customer's orders in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    get,
    lit,
    lower,
    posexplode,
    regexp_replace,
    struct,
    trim,
    unix_date,
    when,
)

from orderlake.functions.columns import is_true, present, sum_of, sum_or_zero
from orderlake.functions.exact import to_cents, to_dollars
from orderlake.functions.orders import (
    DISCOUNT_CATEGORIES,
    discount_category,
    is_delivered,
    placed_orders,
)
from orderlake.functions.times import DAY, from_micros, to_micros, week_start
from orderlake.operators.components import connected_components
from orderlake.operators.latest import max_row_per_key
from orderlake.operators.ordered import scan_in_order
from orderlake.operators.percentiles import exact_percentiles
from orderlake.operators.sizes import materialize_if_large
from orderlake.operators.skew import join_per_key
from orderlake.sources.scratch import materialize


def _delivered_customer_orders(orders: DataFrame) -> DataFrame:
    return placed_orders(orders.filter(is_delivered() & present("customer_id")))


def contact_history(orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's email and phone.

    Reverting to an earlier value also creates a new version.
    """
    contact_events = placed_orders(orders.filter(present("customer_id"))).select(
        "customer_id",
        to_micros("placed_at").alias("at"),
        "order_id",
        struct("customer_email", "customer_phone").alias("contact"),
    )
    deduped_events = max_row_per_key(contact_events, ["customer_id", "at"]).drop(
        "order_id"
    )
    changes = (
        scan_in_order(deduped_events, ["customer_id"], "at", previous=["contact"])
        .filter(~col("contact").eqNullSafe(col("previous_contact")))
        .select("customer_id", "at", "contact", lit(1).alias("versions"))
    )
    versions = scan_in_order(
        changes, ["customer_id"], "at", following=["at"], running=["versions"]
    )
    return versions.select(
        "customer_id",
        col("running_versions").alias("version_number"),
        "contact.*",
        from_micros("at").alias("effective_from"),
        from_micros("following_at").alias("effective_to"),
        col("following_at").isNull().alias("is_current"),
    )


def rfm_scores(orders: DataFrame) -> DataFrame:
    """Score each customer's recency, frequency and spend from 1 to 5 by quintile.

    A score is one plus the number of quintile boundaries the value exceeds, so ties get the same
    score. Computing the twelve boundaries avoids three global sorts of the customers.
    """
    customer_metrics = materialize(
        _delivered_customer_orders(orders)
        .groupBy("customer_id")
        .agg(
            unix_date(F.max("placed_at").cast("date")).cast("long").alias("recency"),
            count("*").alias("frequency"),
            sum_or_zero(to_cents("total_amount")).alias("spend"),
        )
    )
    measures = ["recency", "frequency", "spend"]
    percentiles = [20, 40, 60, 80, 100]
    unpivoted = customer_metrics.unpivot([], measures, "measure", "value")
    boundaries = dict.fromkeys(measures, [0] * len(percentiles))
    for measure, _, *cutoffs in exact_percentiles(
        unpivoted, ["measure"], "value", percentiles
    ).collect():
        boundaries[measure] = cutoffs
    last_order_day = boundaries["recency"][-1]
    return customer_metrics.select(
        "customer_id",
        (last_order_day - col("recency")).cast("int").alias("recency_days"),
        col("frequency").alias("order_count"),
        to_dollars("spend").alias("total_spent"),
        *(
            (1 + sum_of((col(name) > cutoff).cast("int") for cutoff in cutoffs)).alias(
                f"{name}_score"
            )
            for name, cutoffs in boundaries.items()
        ),
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by first-order week.

    The window functions run over one row per customer-week or cohort-week, not individual orders.
    """
    active_weeks = _delivered_customer_orders(orders).select(
        "customer_id", week_start("placed_at").alias("week")
    )
    cohort_week = F.min("week").over(Window.partitionBy("customer_id"))
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    activity = (
        active_weeks.distinct()
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_customers"))
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return activity.select(
        "cohort_week",
        "weeks_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
    )


def discount_reorder_rate(orders: DataFrame, within_days: int = 14) -> DataFrame:
    """Compute the rate of reorders within ``within_days`` for each discount category.

    Orders with an incomplete observation window are excluded, as they would understate the rate.
    """
    count_cols = [f"band_{i}" for i in range(len(DISCOUNT_CATEGORIES))]
    order_counts = materialize_if_large(
        _delivered_customer_orders(orders)
        .withColumn("category", discount_category())
        .groupBy("customer_id", to_micros("placed_at").alias("at"))
        .agg(
            *(
                count_if(col("category") == category).alias(count_col)
                for category, count_col in zip(
                    DISCOUNT_CATEGORIES, count_cols, strict=True
                )
            )
        )
    )
    window_end = col("at") + within_days * DAY
    observed_orders = (
        scan_in_order(order_counts, ["customer_id"], "at", following=["at"])
        .filter(window_end <= order_counts.agg(F.max("at")).scalar())
        .select(
            posexplode(array(*count_cols)).alias("band", "orders"),
            is_true(col("following_at") <= window_end).alias("is_followed"),
        )
        .filter("orders > 0")
    )
    reorder_count = sum_or_zero(when(col("is_followed"), col("orders")))
    category = get(lit(list(DISCOUNT_CATEGORIES)), "band")
    return observed_orders.groupBy(category.alias("discount_category")).agg(
        F.sum("orders").alias("observed_orders"),
        reorder_count.alias("followed_orders"),
        (reorder_count / F.sum("orders")).alias("reorder_rate"),
    )


def identity_clusters(orders: DataFrame) -> DataFrame:
    """Cluster accounts linked directly or transitively by a shared email or phone.

    Emails are trimmed and lowercased, and phones are normalized to digits. Each account is linked
    only to the smallest ``customer_id`` sharing the contact, so the number of edges per contact
    is linear rather than quadratic.
    """
    raw_contacts = (
        orders.filter(present("customer_id"))
        .select("customer_id", "customer_email", "customer_phone")
        .distinct()
    )
    email = lower(trim("customer_email"))
    phone = regexp_replace("customer_phone", "[^0-9]+", "")
    contacts = materialize(
        raw_contacts.select(
            "customer_id", posexplode(array(email, phone)).alias("kind", "contact")
        )
    )
    valid_contacts = contacts.filter(col("contact") != "")
    shared_contacts = (
        valid_contacts.groupBy("kind", "contact")
        .agg(F.min("customer_id").alias("anchor"), F.max("customer_id").alias("last"))
        .filter("anchor != last")
        .drop("last")
    )
    edges = join_per_key(valid_contacts, shared_contacts, ["kind", "contact"], "inner")
    members = connected_components(edges, "customer_id", "anchor").toDF(
        "customer_id", "cluster_id"
    )

    cluster_sizes = members.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    linked_accounts = join_per_key(members, cluster_sizes, ["cluster_id"]).unionByName(
        cluster_sizes.withColumn("customer_id", col("cluster_id"))
    )
    return (
        contacts.select("customer_id")
        .distinct()
        .join(linked_accounts, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("cluster_id", "customer_id").alias("cluster_id"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )
