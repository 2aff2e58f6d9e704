SELECT * FROM @order_union
