-- The timed bulk orders, each with its discount band.
SELECT *, CASE WHEN discount = 0 THEN 'No discount'
               WHEN discount < 5 THEN 'Small (under $5)'
               WHEN discount < 10 THEN 'Medium ($5-$10)'
               ELSE 'Large ($10+)' END AS discount_category
FROM @timed_orders
