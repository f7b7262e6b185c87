-- uses: clean_transactions
SELECT franchise_id, changed_columns, count(*) AS corrected_sales, count(*) FILTER (difference < 0) AS lowered_sales,
    sum(difference)::DECIMAL(22, 2) AS revenue_change
FROM (
    SELECT was.franchise_id, today.total_price - was.total_price AS difference, array_to_string([
        name FOR name IN ['customer_id', 'franchise_id', 'txn_ts', 'product', 'quantity', 'unit_price', 'total_price',
            'payment_method', 'card_last4']
        IF json_extract_string(to_json(was), name) IS DISTINCT FROM json_extract_string(to_json(today), name)
    ], ',') AS changed_columns
    FROM clean_transactions today
    JOIN (
        SELECT * FROM sale_rows
        WHERE is_valid
        QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _ingested_at, _row_hash DESC) = 1
    ) was USING (transaction_id)
    WHERE was._row_hash <> today._row_hash
)
WHERE changed_columns <> ''
GROUP BY 1, 2
