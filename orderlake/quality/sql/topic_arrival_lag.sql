WITH lags AS (
    SELECT topic, msg_partition, CAST(msg_timestamp AS DATE) AS arrival_date, count(*) AS n,
           list_sort(list((epoch_us(msg_timestamp) - epoch_us(delivered_at)) / 1000000)) AS seconds
    FROM (SELECT *, @time(delivery_timestamp) AS delivered_at FROM @live_orders)
    WHERE delivered_at IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT topic, msg_partition, arrival_date, n AS timed_messages,
       seconds[(50 * n + 99) // 100] AS p50_seconds, seconds[(95 * n + 99) // 100] AS p95_seconds,
       seconds[n] AS max_seconds
FROM lags
