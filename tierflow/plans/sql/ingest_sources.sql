-- uses: entity_rows
SELECT 'raw_' || entity AS _source_table, _ingested_at, count(*) AS row_count,
    count(*) - count(record_id) AS null_keys, count(DISTINCT _row_hash) AS distinct_rows
FROM entity_rows
GROUP BY 1, 2
