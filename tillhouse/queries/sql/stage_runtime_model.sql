WITH fits AS (
    SELECT dataset, stage, count(*) AS records,
           count(DISTINCT input_rows) > 1 AS sizes_vary, count(DISTINCT micros) > 1 AS times_vary,
           regr_intercept(micros / 1e6, input_rows) AS intercept,
           regr_slope(micros, input_rows) AS slope, regr_r2(micros, input_rows) AS explained
    FROM audit_trail
    WHERE status = 'SUCCESS' AND micros >= 0
    GROUP BY dataset, stage
)
SELECT dataset, stage, records, if(sizes_vary, intercept, NULL) AS base_seconds,
       if(sizes_vary, slope, NULL) AS seconds_per_million_rows,
       if(sizes_vary AND times_vary, explained, NULL) AS r_squared
FROM fits
