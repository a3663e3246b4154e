SELECT customer_id, '***' AS phone, email, city, signup_date FROM customers_raw
