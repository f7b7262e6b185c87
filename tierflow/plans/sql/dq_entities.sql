-- uses: entity_names, entity_rows, clean_franchises
SELECT entity, delivered AS bronze_records, kept AS silver_records, rejected AS quarantined_records,
    delivered - kept - rejected AS duplicates_removed,
    if(entity = 'franchises', (SELECT count(*) FROM clean_franchises WHERE _dq_warnings <> ''), 0) AS warned_records,
    ((20000 * rejected + delivered) // nullif(2 * delivered, 0)) / 100 AS quarantine_pct
FROM (
    SELECT entity, count(is_valid) AS delivered, count(DISTINCT record_id) FILTER (is_valid) AS kept,
        count(*) FILTER (NOT is_valid) AS rejected
    FROM entity_names
    LEFT JOIN entity_rows USING (entity)
    GROUP BY 1
)
