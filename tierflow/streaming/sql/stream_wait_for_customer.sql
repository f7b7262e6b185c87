-- uses: sale_rows
SELECT transaction_id, customer_id, _row_hash, _ingested_at,
    CASE
        WHEN customer_known_at <= _ingested_at THEN 'known'
        WHEN customer_known_at <= _ingested_at + INTERVAL 24 HOUR THEN 'waited'
        ELSE 'expired'
    END AS outcome,
    CASE outcome
        WHEN 'known' THEN 0
        WHEN 'waited' THEN (epoch_us(customer_known_at) - epoch_us(_ingested_at)) // 1000000
    END AS wait_seconds
FROM sale_rows
WHERE customer_id IS NOT NULL
