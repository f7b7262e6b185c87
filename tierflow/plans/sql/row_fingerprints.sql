-- uses: entity_rows
SELECT entity, record_id, raw_record, _row_hash, _ingested_at FROM entity_rows
