WITH facts AS MATERIALIZED (
    SELECT *, coalesce(CAST(arrived_at AS DATE) NOT BETWEEN '2025-03-22' AND '2025-03-27', true) AS stays,
           row_number() OVER (
               PARTITION BY customer_id
               ORDER BY @time(order_timestamp) DESC, order_id DESC, customer_name DESC,
                        customer_email DESC, customer_phone DESC) AS age,
           CASE WHEN customer_id IS NOT NULL
                THEN [customer_name, customer_email, customer_phone] END AS contacts
    FROM (SELECT * FROM @file_orders UNION ALL BY NAME SELECT * FROM bulk_orders)
), customers AS (
    SELECT customer_id, count(*) AS facts_before, count(*) FILTER (WHERE stays) AS facts_after,
           arg_min(contacts, age) AS earlier, arg_min(contacts, age) FILTER (WHERE stays) AS later
    FROM facts GROUP BY 1
)
SELECT customer_id, facts_before, facts_after, later IS NOT NULL AS in_dimension,
       earlier[2] AS email_before, later[1] AS customer_name, later[2] AS customer_email,
       later[3] AS customer_phone
FROM customers
