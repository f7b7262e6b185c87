WITH cells AS (
    SELECT 'raw_suppliers' AS source_table, *
    FROM (SELECT COLUMNS('^[^_].*')::VARCHAR FROM raw_suppliers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_franchises', *
    FROM (SELECT COLUMNS('^[^_].*')::VARCHAR FROM raw_franchises)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_customers', *
    FROM (SELECT COLUMNS('^[^_].*')::VARCHAR FROM raw_customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_transactions', *
    FROM (SELECT COLUMNS('^[^_].*')::VARCHAR FROM raw_transactions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), judged AS (
    SELECT *, trim(cell, ' ') AS bare,
        CASE
            WHEN column_name IN ('longitude', 'latitude') THEN try_cast(cell AS DOUBLE) IS NOT NULL
            WHEN column_name = 'unitprice' THEN try_cast(cell AS DECIMAL(10, 2)) IS NOT NULL
            WHEN column_name = 'totalprice' THEN try_cast(cell AS DECIMAL(12, 2)) IS NOT NULL
            WHEN column_name = 'quantity'
                THEN regexp_full_match(cell, '\s*[+-]?\d+\s*') AND try_cast(cell AS INTEGER) IS NOT NULL
            WHEN column_name = 'datetime'
                THEN regexp_matches(cell, '^\s*\d{4}-') AND try_cast(cell AS TIMESTAMPTZ) IS NOT NULL
        END AS is_readable
    FROM cells
)
SELECT source_table, column_name, count(judged.column_name) AS row_count, row_count - count(cell) AS null_rows,
    count(*) FILTER (bare = '') AS blank_rows, count(*) FILTER (bare NOT IN ('', cell)) AS padded_rows,
    count(DISTINCT cell) AS distinct_values, max(length(cell))::INTEGER AS max_length,
    CASE WHEN column_name IN ('longitude', 'latitude', 'unitprice', 'totalprice', 'quantity', 'datetime')
        THEN count(*) FILTER (bare <> '' AND NOT is_readable) END AS unreadable_rows
FROM (
    SELECT table_name AS source_table, column_name
    FROM information_schema.columns
    WHERE table_name IN ('raw_suppliers', 'raw_franchises', 'raw_customers', 'raw_transactions')
        AND NOT starts_with(column_name, '_')
)
LEFT JOIN judged USING (source_table, column_name)
GROUP BY 1, 2
