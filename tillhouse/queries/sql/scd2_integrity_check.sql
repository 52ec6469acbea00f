WITH neighbours AS (
    SELECT *, lead(effective_from) OVER (
        PARTITION BY customer_id, effective_from IS NULL
        ORDER BY effective_from, effective_to NULLS LAST, line_no) AS next_from
    FROM dimension_load
    WHERE customer_id IS NOT NULL
)
SELECT customer_id, count(*) AS versions, count(*) FILTER (is_current) AS current_rows,
       count(*) FILTER (effective_from IS NULL OR effective_from > effective_to) AS bad_intervals,
       count(*) FILTER (is_current = (effective_to IS NOT NULL)) AS flag_mismatches,
       count(*) FILTER (effective_to < next_from) AS gaps,
       count(next_from) FILTER (effective_to IS NULL OR effective_to > next_from) AS overlap_pairs
FROM neighbours
GROUP BY customer_id
HAVING current_rows <> 1 OR bad_intervals + flag_mismatches + gaps + overlap_pairs > 0
