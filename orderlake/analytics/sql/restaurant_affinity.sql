WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY restaurant_id) AS customers
    FROM (SELECT DISTINCT restaurant_id, customer_id FROM bulk_orders
          WHERE order_status_id = 1 AND restaurant_id IS NOT NULL AND customer_id IS NOT NULL)
),
pairs AS (
    SELECT a.restaurant_id, b.restaurant_id AS other_restaurant_id, count(*) AS shared_customers,
           count(*) / (min(a.customers) + min(b.customers) - count(*)) AS similarity
    FROM visits AS a JOIN visits AS b USING (customer_id)
    WHERE a.restaurant_id <> b.restaurant_id
    GROUP BY 1, 2
    HAVING count(*) >= 2
)
SELECT restaurant_id,
       CAST(row_number() OVER (PARTITION BY restaurant_id
                               ORDER BY similarity DESC, other_restaurant_id) AS INTEGER)
           AS affinity_rank,
       other_restaurant_id, shared_customers, similarity
FROM pairs
QUALIFY affinity_rank <= 5
