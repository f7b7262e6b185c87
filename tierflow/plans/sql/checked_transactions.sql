-- uses: sale_rows
SELECT transaction_id, _row_hash, _ingested_at, coalesce(array_to_string(failed, ','), '') AS dq_failed_rules, is_valid
FROM sale_rows
