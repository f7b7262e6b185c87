-- uses: clean_transactions
SELECT transaction_id, franchise_id, txn_ts, product, quantity, total_price, _row_hash, _ingested_at, rows_seen,
    first_ingested_at
FROM clean_transactions
JOIN (
    SELECT transaction_id, count(*) AS rows_seen, min(_ingested_at) AS first_ingested_at
    FROM sale_rows
    WHERE is_valid
    GROUP BY 1
) USING (transaction_id)
