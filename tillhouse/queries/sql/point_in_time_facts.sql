SELECT order_id, order_date, f.customer_id, revenue, v.line_no AS version_line_no,
       v.state AS state_then, f.state AS state_now
FROM strict_gold_build f
LEFT JOIN dimension_load v ON v.customer_id = f.customer_id
    AND effective_from <= order_date::TIMESTAMP
    AND coalesce(effective_to, 'infinity') > order_date::TIMESTAMP
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY effective_from DESC, v.line_no) = 1
