-- uses: entity_rows, clean_suppliers
SELECT _ingested_at::DATE AS arrival_date, entity, rule, severity,
    count(*) FILTER (NOT fails) AS passed_records, count(*) FILTER (fails) AS failed_records
FROM (
    SELECT _ingested_at, entity, rule, 'quarantine' AS severity, list_contains(failed, rule) AS fails
    FROM entity_rows
    JOIN (
        SELECT 'suppliers' AS entity, unnest(['supplier_id_not_null', 'supplier_name_not_null', 'ingredient_not_null',
            'approved_valid', 'coordinates_in_range']) AS rule
        UNION ALL
        SELECT 'franchises', unnest(['franchise_id_not_null', 'franchise_name_not_null', 'country_not_null',
            'size_valid', 'coordinates_in_range'])
        UNION ALL
        SELECT 'customers', unnest(['customer_id_not_null', 'email_valid', 'gender_valid'])
        UNION ALL
        SELECT 'transactions', unnest(['transaction_id_not_null', 'franchise_id_not_null', 'franchise_known',
            'customer_known', 'product_not_null', 'quantity_in_range', 'unit_price_positive', 'total_price_matches',
            'txn_ts_in_range', 'payment_method_valid'])
    ) USING (entity)
    UNION ALL
    SELECT _ingested_at, 'franchises', 'supplier_known', 'warning',
        (supplier_id IN (SELECT supplier_id FROM clean_suppliers)) IS NOT TRUE
    FROM franchise_rows
)
GROUP BY 1, 2, 3, 4
