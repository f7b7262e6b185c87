-- uses: sale_rows
SELECT transaction_id, customer_id, franchise_id, txn_ts, product, quantity, unit_price, total_price, payment_method,
    card_last4, txn_date, '' AS _dq_warnings, _row_hash, _ingested_at
FROM sale_rows
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _ingested_at DESC, _row_hash DESC) = 1
