WITH waits AS (
    SELECT zone_id, count(*) AS n,
           list_sort(list((epoch_us(delivered_at) - epoch_us(placed_at)) / 60000000)) AS ascending
    FROM @timed_orders
    WHERE order_status_id = 1 AND delivered_at > placed_at
    GROUP BY 1
)
SELECT zone_id, n AS deliveries, ascending[(50 * n + 99) // 100] AS p50_min,
       ascending[(90 * n + 99) // 100] AS p90_min, ascending[(99 * n + 99) // 100] AS p99_min,
       ascending[n] AS max_min
FROM waits
