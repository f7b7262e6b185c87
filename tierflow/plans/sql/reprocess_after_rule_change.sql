-- uses: sale_rows, clean_transactions, clean_franchises
WITH with_cash AS (
    SELECT * FROM sale_rows
    WHERE is_valid OR failed = ['payment_method_valid'] AND payment_method = 'CASH'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _ingested_at DESC, _row_hash DESC) = 1
)
SELECT txn_date AS sales_date, payment_method,
    count(*) FILTER (NOT is_after) AS transactions_before,
    count(*) FILTER (is_after) AS transactions_after,
    sum(if(is_after, 0, total_price))::DECIMAL(22, 2) AS revenue_before,
    sum(if(is_after, total_price, 0))::DECIMAL(22, 2) AS revenue_after,
    count(DISTINCT country) FILTER (payment_method = 'CASH') AS known_method_failures
FROM (
    SELECT false AS is_after, txn_date, payment_method, total_price, franchise_id FROM clean_transactions
    UNION ALL
    SELECT true, txn_date, payment_method, total_price, franchise_id FROM with_cash
)
JOIN clean_franchises USING (franchise_id)
GROUP BY 1, 2
