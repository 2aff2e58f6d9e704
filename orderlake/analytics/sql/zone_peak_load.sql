WITH spans AS (
    SELECT DISTINCT order_id, zone_id, placed_at, delivered_at FROM @timed_orders
    WHERE order_status_id = 1 AND zone_id IS NOT NULL AND delivered_at > placed_at
),
loads AS (
    SELECT zone_id, moment, step,
           sum(step) OVER (PARTITION BY zone_id ORDER BY moment) AS open_now
    FROM (SELECT zone_id, placed_at AS moment, 1 AS step FROM spans
          UNION ALL
          SELECT zone_id, delivered_at, -1 FROM spans)
)
SELECT zone_id, CAST(moment AS DATE) AS order_date, count(*) AS orders_placed,
       CAST(max(open_now) AS BIGINT) AS peak_open,
       first(moment ORDER BY open_now DESC, moment) AS peak_at
FROM loads
WHERE step = 1
GROUP BY 1, 2
