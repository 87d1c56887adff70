SELECT count(*) AS result_count, avg(v) AS mean_value, median(v) AS median_value, min(v) AS min_value,
       max(v) AS max_value, avg(100 * CAST(v > 9 AS INTEGER)) AS pct_above_9
FROM denominator_hba1c
