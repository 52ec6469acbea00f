SELECT * EXCLUDE (line_no), (SELECT instant FROM delivery_time) AS effective_from,
       NULL::TIMESTAMP AS effective_to, true AS is_current
FROM strict_silver_customers
