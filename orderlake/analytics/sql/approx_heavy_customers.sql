-- The sketch only narrows the search, so the result is exact.
SELECT customer_id, count(*) AS estimated_orders,
       CAST(sum(count(*)) OVER () AS BIGINT) AS total_orders
FROM bulk_orders
WHERE customer_id IS NOT NULL
GROUP BY 1
QUALIFY 1000 * estimated_orders >= total_orders
