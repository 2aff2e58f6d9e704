WITH purchases AS (
    SELECT customer_id, placed_at, discount_category FROM @orders_by_discount
    WHERE order_status_id = 1 AND customer_id IS NOT NULL AND placed_at IS NOT NULL
)
SELECT earlier.discount_category, count(*) AS observed_orders,
       count(*) FILTER (WHERE later.placed_at <= earlier.placed_at + INTERVAL 14 DAY)
           AS followed_orders,
       followed_orders / observed_orders AS reorder_rate
FROM purchases AS earlier
ASOF LEFT JOIN purchases AS later
  ON later.customer_id = earlier.customer_id AND earlier.placed_at < later.placed_at
WHERE earlier.placed_at + INTERVAL 14 DAY <= (SELECT max(placed_at) FROM purchases)
GROUP BY 1
