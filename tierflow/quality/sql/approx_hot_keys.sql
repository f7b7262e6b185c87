SELECT column_name, key_value, count(*) AS estimated_rows
FROM (
    SELECT unnest(['franchiseid', 'customerid', 'product']) AS column_name,
        unnest([franchiseid::VARCHAR, customerid::VARCHAR, product]) AS key_value
    FROM raw_transactions
)
WHERE key_value IS NOT NULL
GROUP BY 1, 2
HAVING 100 * count(*) >= (SELECT count(*) FROM raw_transactions)
