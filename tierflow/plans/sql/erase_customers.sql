-- uses: customer_rows, sale_rows, clean_customers, clean_transactions
WITH lapsed AS (
    SELECT DISTINCT customer_id, true AS erased FROM customer_rows
    ANTI JOIN (FROM clean_transactions WHERE txn_date >= '2024-05-01') USING (customer_id)
), stored (entity, layer, customer_id, card, note) AS (
    SELECT 'transactions', 'bronze', customer_id, card_last4, raw_record ->> 'note' FROM sale_rows
    UNION ALL SELECT 'transactions', 'silver', customer_id, card_last4, NULL FROM clean_transactions
    UNION ALL
    SELECT 'transactions', 'quarantine', customer_id, card_last4, raw_record ->> 'note'
    FROM sale_rows WHERE NOT is_valid
    UNION ALL SELECT 'customers', 'bronze', customer_id, NULL, NULL FROM customer_rows
    UNION ALL SELECT 'customers', 'silver', customer_id, NULL, NULL FROM clean_customers
    UNION ALL SELECT 'customers', 'quarantine', customer_id, NULL, NULL FROM customer_rows WHERE NOT is_valid
)
SELECT entity, layer, count(present) AS rows_before,
    count(present) - if(entity = 'customers', count(erased), 0) AS rows_after,
    count(erased) AS erased_rows,
    count(DISTINCT customer_id) FILTER (erased IS NULL) AS customers_after,
    count(card) FILTER (erased IS NULL) AS card_rows,
    count(note) FILTER (erased IS NULL) AS note_rows
FROM (FROM unnest(['customers', 'transactions']) e(entity), unnest(['bronze', 'silver', 'quarantine']) l(layer))
LEFT JOIN (SELECT *, true AS present FROM stored LEFT JOIN lapsed USING (customer_id)) USING (entity, layer)
GROUP BY 1, 2
