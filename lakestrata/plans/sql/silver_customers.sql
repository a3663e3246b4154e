SELECT customer_id, phone, email, city, signup_date FROM customers_raw
