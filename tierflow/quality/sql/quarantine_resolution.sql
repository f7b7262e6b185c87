-- uses: entity_rows
SELECT entity, record_id::VARCHAR AS record_key, count(*) FILTER (NOT is_valid) AS rejected_rows, last_rejected_at,
    min(_ingested_at) FILTER (is_valid AND _ingested_at >= last_rejected_at) AS fixed_at,
    CASE WHEN fixed_at IS NOT NULL THEN 'fixed' WHEN bool_or(is_valid) THEN 'stale' ELSE 'open' END AS status
FROM (
    SELECT *, max(_ingested_at) FILTER (NOT is_valid) OVER (PARTITION BY entity, record_id) AS last_rejected_at
    FROM entity_rows
)
WHERE record_id IS NOT NULL AND last_rejected_at IS NOT NULL
GROUP BY entity, record_id, last_rejected_at
