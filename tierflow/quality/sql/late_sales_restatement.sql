-- uses: clean_transactions
SELECT franchise_id, txn_date AS sales_date,
    ifnull(sum(total_price) FILTER (early), 0)::DECIMAL(22, 2) AS revenue_before,
    ifnull(sum(total_price) FILTER (NOT early), 0)::DECIMAL(22, 2) AS revenue_after,
    (revenue_after - revenue_before)::DECIMAL(22, 2) AS revenue_change,
    count(*) FILTER (early) AS transactions_before, count(*) FILTER (NOT early) AS transactions_after
FROM (
    SELECT franchise_id, txn_date, total_price, true AS early
    FROM sale_rows
    WHERE is_valid AND _ingested_at < '2024-05-01'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _ingested_at DESC, _row_hash DESC) = 1
    UNION ALL
    SELECT franchise_id, txn_date, total_price, false FROM clean_transactions
)
WHERE txn_date < '2024-05-01'
GROUP BY 1, 2
HAVING revenue_change <> 0 OR transactions_before <> transactions_after
