-- uses: entity_names, entity_rows
SELECT entity, count(record_id) AS valid_rows, count(DISTINCT record_id) AS kept,
    valid_rows - count(DISTINCT _row_hash) AS repeats,
    count(DISTINCT delivery) - kept AS updates,
    count(DISTINCT _row_hash) - count(DISTINCT delivery) AS conflicts
FROM entity_names
LEFT JOIN (
    SELECT *, (record_id, min(_ingested_at) OVER (PARTITION BY entity, record_id, _row_hash)) AS delivery
    FROM entity_rows
    WHERE is_valid
) USING (entity)
GROUP BY 1
