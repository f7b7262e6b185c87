-- uses: clean_transactions, clean_franchises
-- Amounts are also given in cents: (2 * a + b) // (2 * b) is a / b rounded half up, without floating point.
SELECT sale.*, shop.* EXCLUDE (franchise_id, _dq_warnings, _row_hash, _ingested_at),
    (total_price * 100)::HUGEINT AS cents, max(txn_date) OVER () AS as_of, as_of - txn_date AS age
FROM clean_transactions sale
JOIN clean_franchises shop ON shop.franchise_id = sale.franchise_id
