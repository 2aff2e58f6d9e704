WITH moments AS (
    SELECT customer_id, placed_at, customer_email, customer_phone
    FROM @timed_orders
    WHERE customer_id IS NOT NULL AND placed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, placed_at
        ORDER BY order_id DESC NULLS LAST, customer_email DESC NULLS LAST,
                 customer_phone DESC NULLS LAST) = 1
),
openings AS (
    SELECT * FROM moments
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY placed_at)
    QUALIFY row_number() OVER in_time = 1
         OR customer_email IS DISTINCT FROM lag(customer_email) OVER in_time
         OR customer_phone IS DISTINCT FROM lag(customer_phone) OVER in_time
)
SELECT customer_id, row_number() OVER in_time AS version_number, customer_email, customer_phone,
       placed_at AS effective_from, lead(placed_at) OVER in_time AS effective_to,
       lead(placed_at) OVER in_time IS NULL AS is_current
FROM openings
WINDOW in_time AS (PARTITION BY customer_id ORDER BY placed_at)
