SELECT customer_id, phone, email, city, signup_date FROM customers_raw c
WHERE customer_id IN (SELECT customer_id FROM order_items_raw WHERE customer_id IS NOT NULL)
