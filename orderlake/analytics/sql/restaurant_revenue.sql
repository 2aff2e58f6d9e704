SELECT restaurant_name, cuisine_type, count(*) AS total_orders,
       @total(total_amount) AS total_revenue,
       @mean(total_amount, 2) AS avg_order_value,
       @mean(tip_amount, 2) AS avg_tip
FROM bulk_orders JOIN @dim_restaurant USING (restaurant_id)
GROUP BY 1, 2
