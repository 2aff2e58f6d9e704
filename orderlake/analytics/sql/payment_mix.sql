SELECT payment_method, is_digital, count(*) AS order_count,
       @total(total_amount) AS total_revenue, @percent() AS pct_of_orders
FROM bulk_orders JOIN @dim_payment USING (payment_method_id)
GROUP BY 1, 2
