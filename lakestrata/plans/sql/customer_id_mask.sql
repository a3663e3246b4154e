SELECT order_id, item_seq, '***MASKED***' AS customer_id, product_id, channel, landing_file FROM order_items_raw
