SELECT * FROM raw_sales ANTI JOIN dedup_keep_first USING (line_no)
