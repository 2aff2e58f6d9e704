-- Enrichment, with the staged orders standing in for the bulk history.
WITH staged AS (SELECT * FROM @order_union)
SELECT * FROM (WITH bulk_orders AS (SELECT * FROM staged) SELECT * FROM @order_enrich)
