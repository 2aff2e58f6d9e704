SELECT driver_id, driver_name, driver_rating, driver_phone
FROM @timed_orders
WHERE driver_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY driver_id
    ORDER BY placed_at DESC NULLS LAST, order_id DESC NULLS LAST, driver_name DESC NULLS LAST,
             driver_rating DESC NULLS LAST, driver_phone DESC NULLS LAST) = 1
