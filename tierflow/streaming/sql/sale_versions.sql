-- uses: sale_rows
SELECT DISTINCT _row_hash, customer_id, franchise_id, txn_ts, quantity, total_price FROM sale_rows WHERE is_valid
