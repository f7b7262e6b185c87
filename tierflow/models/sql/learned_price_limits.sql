-- uses: clean_transactions
SELECT transaction_id, product, unit_price, usual_price,
    CASE
        WHEN usual_price IS NULL THEN 'unknown'
        WHEN unit_price > 3 * usual_price THEN 'high'
        WHEN 3 * unit_price < usual_price THEN 'low'
        ELSE 'ok'
    END AS verdict
FROM clean_transactions
LEFT JOIN (
    SELECT product, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS usual_price
    FROM clean_transactions
    WHERE _ingested_at < '2024-05-01'
    GROUP BY 1
    HAVING count(*) >= 5
) USING (product)
WHERE _ingested_at >= '2024-05-01'
