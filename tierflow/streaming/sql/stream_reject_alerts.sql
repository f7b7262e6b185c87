-- uses: sale_rows
SELECT date_trunc('hour', _ingested_at) - to_hours(back) AS window_start, window_start + INTERVAL 6 HOUR AS window_end,
    count(*) AS row_count, count(*) FILTER (NOT is_valid) AS rejected_rows,
    ((20000 * rejected_rows + row_count) // (2 * row_count)) / 100 AS rejected_pct,
    row_count >= 20 AND 4 * rejected_rows > row_count AS alert
FROM (SELECT _ingested_at, is_valid, unnest(range(6)) AS back FROM sale_rows)
GROUP BY 1
