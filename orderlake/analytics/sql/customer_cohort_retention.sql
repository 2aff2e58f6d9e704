WITH active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('week', @time(order_timestamp)) AS DATE) AS monday
    FROM @staged_orders
    WHERE order_status_id = 1 AND customer_id IS NOT NULL AND @time(order_timestamp) IS NOT NULL
),
members AS (
    SELECT customer_id, min(monday) AS cohort_week,
           count(*) OVER (PARTITION BY min(monday)) AS cohort_size
    FROM active GROUP BY 1
)
SELECT cohort_week, CAST((monday - cohort_week) // 7 AS INTEGER) AS weeks_since, cohort_size,
       count(*) AS active_customers, count(*) / cohort_size AS retention
FROM active JOIN members USING (customer_id)
GROUP BY 1, 2, 3
