SELECT line_no, @text(customer_id) AS customer_id, @text(customer_name) AS customer_name,
       @text(email) AS email, @text(state) AS state, @date(signup_date) AS signup_date,
       @instant(effective_from) AS effective_from, @instant(effective_to) AS effective_to,
       coalesce(lower(is_current) IN ('true', '1'), false) AS is_current
FROM prior_dim_customer
