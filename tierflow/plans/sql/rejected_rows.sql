-- uses: entity_rows
SELECT entity, record_id::VARCHAR AS record_key, array_to_string(failed, ',') AS dq_failed_rules, raw_record,
    'raw_' || entity AS _source_table, _ingested_at
FROM entity_rows
WHERE NOT is_valid
