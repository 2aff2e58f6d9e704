WITH delivered AS MATERIALIZED (
    SELECT row_number() OVER () AS line, zone_id, placed_at, total_amount
    FROM @timed_orders WHERE order_status_id = 1 AND placed_at IS NOT NULL
),
placed AS (
    SELECT placed_at, total_amount, region, effective_from IS NOT NULL AS has_version
    FROM delivered
    LEFT JOIN stored_locations AS versions
      ON versions.zone_id = delivered.zone_id AND effective_from <= placed_at
     AND (effective_to IS NULL OR effective_to > placed_at)
    QUALIFY row_number() OVER (
        PARTITION BY line ORDER BY effective_from DESC, region DESC NULLS LAST) = 1
)
SELECT CAST(date_trunc('week', placed_at) AS DATE) AS week_start, has_version, region,
       count(*) AS order_count, @total(total_amount) AS revenue
FROM placed
GROUP BY 1, 2, 3
