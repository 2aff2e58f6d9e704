-- The bulk history with its three times parsed.
SELECT *,
       @time(order_timestamp) AS placed_at,
       @time(pickup_timestamp) AS picked_up_at,
       @time(delivery_timestamp) AS delivered_at
FROM bulk_orders
