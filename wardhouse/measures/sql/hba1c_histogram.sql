SELECT *, 4 * value_count / nullif(sum(value_count) OVER (), 0) AS density
FROM (
    SELECT bin_index, bin_start, bin_end, count(v) AS value_count
    FROM (SELECT CAST(i AS INTEGER) AS bin_index, 2 + i / 4 AS bin_start, 2 + (i + 1) / 4 AS bin_end FROM range(55) t(i))
    LEFT JOIN denominator_hba1c ON v >= bin_start AND (v < bin_end OR v = 15.75 AND bin_index = 54)
    GROUP BY ALL
)
