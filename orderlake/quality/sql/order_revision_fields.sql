WITH disputes AS (
    SELECT count(DISTINCT [COLUMNS(* EXCLUDE (order_id))]) > 1
    FROM @order_union
    WHERE order_id IS NOT NULL
    GROUP BY order_id
),
counts AS (SELECT count(nullif(COLUMNS(*), false)) FROM disputes)
SELECT * FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME field_name VALUE revised_orders)
