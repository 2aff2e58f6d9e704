-- The eight reports, with the staged orders standing in for the bulk history.
WITH staged AS MATERIALIZED (SELECT * FROM @order_union)
SELECT report_name, row_count, CAST(coalesce(covered, 0) AS BIGINT) AS orders_covered
FROM (
    WITH bulk_orders AS (SELECT * FROM staged)
    SELECT 'restaurant_revenue', count(*), sum(total_orders) FROM @restaurant_revenue
    UNION ALL SELECT 'zone_delivery', count(*), sum(total_orders) FROM @zone_delivery
    UNION ALL SELECT 'payment_mix', count(*), sum(order_count) FROM @payment_mix
    UNION ALL SELECT 'cancellation_mix', count(*), sum(order_count) FROM @cancellation_mix
    UNION ALL SELECT 'top_drivers', count(*), sum(deliveries) FROM @top_drivers
    UNION ALL SELECT 'city_cuisine_revenue', count(*), sum(orders) FROM @city_cuisine_revenue
    UNION ALL SELECT 'hourly_orders', count(*), sum(order_count) FROM @hourly_orders
    UNION ALL SELECT 'discount_impact', count(*), sum(order_count) FROM @discount_impact
) AS reports (report_name, row_count, covered)
