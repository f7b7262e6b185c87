-- uses: supplier_rows, franchise_rows, customer_rows, sale_rows
SELECT 'suppliers' AS entity, supplier_id AS record_id, raw_record, _row_hash, _ingested_at, failed, is_valid
FROM supplier_rows
UNION ALL
SELECT 'franchises', franchise_id, raw_record, _row_hash, _ingested_at, failed, is_valid FROM franchise_rows
UNION ALL
SELECT 'customers', customer_id, raw_record, _row_hash, _ingested_at, failed, is_valid FROM customer_rows
UNION ALL
SELECT 'transactions', transaction_id, raw_record, _row_hash, _ingested_at, failed, is_valid FROM sale_rows
