WITH busy AS (
    SELECT restaurant_id, CAST(placed_at AS DATE) AS order_date, count(*) AS n,
           sum(CAST(total_amount AS DECIMAL(28, 2))) AS amount
    FROM @timed_orders
    WHERE order_status_id = 1 AND restaurant_id IS NOT NULL AND placed_at IS NOT NULL
    GROUP BY 1, 2
),
calendar AS (
    SELECT restaurant_id,
           CAST(unnest(generate_series(opened, closed, INTERVAL 1 DAY)) AS DATE) AS order_date
    FROM (SELECT restaurant_id, min(order_date) AS opened, max(order_date) AS closed
          FROM busy GROUP BY 1)
),
filled AS (
    SELECT restaurant_id, order_date, coalesce(n, 0) AS order_count, coalesce(amount, 0) AS amount
    FROM calendar LEFT JOIN busy USING (restaurant_id, order_date)
)
SELECT restaurant_id, order_date, order_count, CAST(amount AS DOUBLE) AS revenue,
       CAST(sum(amount) OVER (by_day ROWS 6 PRECEDING) AS DOUBLE) AS revenue_7d,
       CAST(amount - lag(amount, 7) OVER by_day AS DOUBLE) AS change_on_week
FROM filled
WINDOW by_day AS (PARTITION BY restaurant_id ORDER BY order_date)
