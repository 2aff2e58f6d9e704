WITH placed AS (
    SELECT customer_id, restaurant_id, delivery_address, food_cost, order_id,
           min(@time(order_timestamp)) AS placed_at
    FROM @order_union
    GROUP BY ALL
), paused AS (
    SELECT *, coalesce(placed_at - lag(placed_at) OVER basket > INTERVAL 10 MINUTE, true) AS opens
    FROM placed
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW basket AS (
        PARTITION BY customer_id, restaurant_id, delivery_address, food_cost
        ORDER BY placed_at, order_id)
)
SELECT * EXCLUDE (opens),
       last_value(CASE WHEN opens THEN order_id END IGNORE NULLS) OVER basket AS first_order_id,
       max(CASE WHEN opens THEN placed_at END) OVER basket AS first_placed_at
FROM paused
WINDOW basket AS (
    PARTITION BY customer_id, restaurant_id, delivery_address, food_cost
    ORDER BY placed_at, order_id)
QUALIFY NOT opens
