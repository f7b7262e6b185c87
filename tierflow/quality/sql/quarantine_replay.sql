-- uses: clean_transactions
SELECT transaction_id, sale.total_price, _row_hash, _ingested_at,
    CASE
        WHEN franchise_known_at > _ingested_at AND customer_known_at > _ingested_at THEN 'both'
        WHEN franchise_known_at > _ingested_at THEN 'franchise'
        ELSE 'customer'
    END AS waited_for,
    greatest(franchise_known_at, customer_known_at) AS released_at, winner.product IS NOT NULL AS is_current
FROM sale_rows sale
LEFT JOIN clean_transactions winner USING (transaction_id, _row_hash, _ingested_at)
WHERE is_valid AND released_at > _ingested_at
