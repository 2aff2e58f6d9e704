WITH trips AS (
    SELECT driver_id, order_id, min(picked_up_at) AS began, max(delivered_at) AS ended
    FROM @timed_orders
    WHERE order_status_id = 1 AND delivered_at > picked_up_at
    GROUP BY 1, 2
)
SELECT driver_id, a.order_id AS order_a, b.order_id AS order_b,
       greatest(a.began, b.began) AS overlap_start,
       (epoch_us(least(a.ended, b.ended)) - epoch_us(overlap_start)) / 1000000 AS overlap_seconds
FROM trips AS a JOIN trips AS b USING (driver_id)
WHERE a.order_id < b.order_id AND a.began < b.ended AND b.began < a.ended
