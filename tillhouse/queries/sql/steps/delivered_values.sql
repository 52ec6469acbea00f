SELECT dataset, line_no, column_name, @text(cell) AS delivered,
       CASE WHEN column_name IN ('signup_date', 'order_date') THEN @date(cell) IS NULL
            WHEN column_name IN ('quantity', 'unit_price') THEN @number(cell) IS NULL
            ELSE delivered IS NULL END AS reads_as_null
FROM (
    SELECT 'customers' AS dataset, * FROM raw_customers
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL
    SELECT 'products', * FROM raw_products
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL
    SELECT 'sales', * FROM raw_sales
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
)
