WITH priced AS (
    SELECT order_id, total_amount AS stated_total,
           round(CAST(food_cost AS DECIMAL(28, 2)) * 0.08, 2) AS tax,
           CAST(food_cost AS DECIMAL(28, 2)) + CAST(delivery_fee AS DECIMAL(28, 2)) + tax
               - CAST(discount AS DECIMAL(28, 2)) + CAST(tip_amount AS DECIMAL(28, 2)) AS due
    FROM bulk_orders
)
SELECT order_id, CAST(tax AS DOUBLE) AS tax_amount, CAST(due AS DOUBLE) AS total_amount,
       stated_total, due = CAST(stated_total AS DECIMAL(28, 2)) AS total_matches
FROM priced
