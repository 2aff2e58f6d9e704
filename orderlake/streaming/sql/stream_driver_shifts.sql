WITH pickups AS (
    SELECT driver_id, @time(pickup_timestamp) AS picked_up_at, coalesce(tip_amount, 0) AS tip
    FROM @live_orders
    WHERE order_status_id = 1 AND driver_id IS NOT NULL AND picked_up_at IS NOT NULL
),
breaks AS (
    SELECT *, picked_up_at > lag(picked_up_at) OVER (PARTITION BY driver_id ORDER BY picked_up_at)
                             + INTERVAL 90 MINUTE AS after_break
    FROM pickups
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE after_break)
                  OVER (PARTITION BY driver_id ORDER BY picked_up_at) AS shift
    FROM breaks
)
SELECT driver_id, min(picked_up_at) AS first_pickup, max(picked_up_at) AS last_pickup,
       count(*) AS deliveries, @total(tip) AS total_tips
FROM numbered
GROUP BY driver_id, shift
