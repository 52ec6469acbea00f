SELECT line_no, @text(customer_id) AS customer_id, @text(customer_name) AS customer_name,
       @text(email) AS email, @text(state) AS state, @date(signup_date) AS signup_date
FROM raw_customers
