-- uses: typed_sale_rows, franchise_rows, customer_rows
SELECT *, len(failed) = 0 AS is_valid
FROM (
    SELECT *, list_filter(outcomes, lambda rule: rule IS NOT NULL) AS failed
    FROM (
        SELECT *, [
            CASE WHEN transaction_id IS NULL THEN 'transaction_id_not_null' END,
            CASE WHEN franchise_id IS NULL THEN 'franchise_id_not_null' END,
            CASE WHEN franchise_id IS NOT NULL AND franchise_known_at IS NULL THEN 'franchise_known' END,
            CASE WHEN customer_id IS NOT NULL AND customer_known_at IS NULL THEN 'customer_known' END,
            CASE WHEN product IS NULL THEN 'product_not_null' END,
            CASE WHEN (quantity BETWEEN 1 AND 100) IS NOT TRUE THEN 'quantity_in_range' END,
            CASE WHEN (unit_price > 0) IS NOT TRUE THEN 'unit_price_positive' END,
            CASE WHEN (total_price = quantity * unit_price::DECIMAL(22, 2)) IS NOT TRUE THEN 'total_price_matches' END,
            CASE WHEN (txn_ts BETWEEN TIMESTAMP '2020-01-01' AND _ingested_at + INTERVAL 24 HOUR) IS NOT TRUE
                THEN 'txn_ts_in_range' END,
            CASE WHEN (payment_method IN ('VISA', 'MASTERCARD', 'AMEX')) IS NOT TRUE THEN 'payment_method_valid' END
        ] AS outcomes
        FROM typed_sale_rows
        LEFT JOIN (
            SELECT franchise_id, min(_ingested_at) AS franchise_known_at FROM franchise_rows WHERE is_valid GROUP BY 1
        ) USING (franchise_id)
        LEFT JOIN (
            SELECT customer_id, min(_ingested_at) AS customer_known_at FROM customer_rows WHERE is_valid GROUP BY 1
        ) USING (customer_id)
    )
)
