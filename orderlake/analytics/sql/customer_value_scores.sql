WITH customers AS (
    SELECT customer_id, CAST(max(placed_at) AS DATE) AS last_date, count(*) AS order_count,
           coalesce(@total(total_amount), 0) AS total_spent, count(*) OVER () AS n
    FROM @timed_orders
    WHERE order_status_id = 1 AND customer_id IS NOT NULL AND placed_at IS NOT NULL
    GROUP BY 1
)
SELECT customer_id, CAST(max(last_date) OVER () - last_date AS INTEGER) AS recency_days,
       order_count, total_spent,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // n AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // n AS INTEGER) AS spend_score
FROM customers
