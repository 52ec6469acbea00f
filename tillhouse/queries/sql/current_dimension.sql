SELECT customer_id, customer_name, state FROM old_versions
