SELECT discount_category, count(*) AS order_count, @mean(food_cost, 2) AS avg_food_cost,
       @mean(total_amount, 2) AS avg_total, @mean(tip_amount, 2) AS avg_tip
FROM @orders_by_discount
GROUP BY 1
