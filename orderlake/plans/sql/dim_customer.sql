SELECT customer_id, customer_name, customer_email, customer_phone
FROM @timed_orders
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY placed_at DESC NULLS LAST, order_id DESC NULLS LAST, customer_name DESC NULLS LAST,
             customer_email DESC NULLS LAST, customer_phone DESC NULLS LAST) = 1
