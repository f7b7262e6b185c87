-- uses: entity_names, entity_rows
WITH timed AS (
    SELECT *, len(list_filter(failed, lambda rule: rule <> 'txn_ts_in_range')) = 0
        AND (txn_ts BETWEEN TIMESTAMP '2020-01-01' AND TIMESTAMP '2024-06-02') IS TRUE AS passes
    FROM sale_rows
), shops AS (
    SELECT * FROM franchise_rows WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY franchise_id ORDER BY _row_hash DESC) = 1
), sales AS (
    SELECT sale.*, country, region, supplier_id
    FROM timed sale
    JOIN shops USING (franchise_id)
    WHERE passes
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY sale._row_hash DESC) = 1
), judged AS (
    SELECT entity, record_id, failed FROM entity_rows WHERE entity <> 'transactions'
    UNION ALL
    SELECT 'transactions', transaction_id, list_filter(failed, lambda rule: rule <> 'txn_ts_in_range')
        || if(txn_ts BETWEEN TIMESTAMP '2020-01-01' AND TIMESTAMP '2024-06-02', [], ['txn_ts_in_range'])
    FROM sale_rows
), orphans AS (
    SELECT franchise_id FROM shops ANTI JOIN (FROM supplier_rows WHERE is_valid) USING (supplier_id)
), counts (table_name, layer, row_count, holds_sales) AS (
    SELECT 'raw_' || entity, 'bronze', count(failed), false
    FROM entity_names LEFT JOIN judged USING (entity) GROUP BY 1
    UNION ALL
    SELECT 'clean_' || entity, 'silver', count(DISTINCT record_id) FILTER (len(failed) = 0), entity = 'transactions'
    FROM entity_names LEFT JOIN judged USING (entity) GROUP BY entity
    UNION ALL SELECT 'quarantine_records', 'quarantine', count(*), false FROM judged WHERE len(failed) > 0
    UNION ALL SELECT 'franchise_daily', 'gold', count(DISTINCT (franchise_id, txn_date)), true FROM sales
    UNION ALL SELECT 'franchise_performance', 'gold', count(DISTINCT franchise_id), true FROM sales
    UNION ALL SELECT 'product_daily', 'gold', count(DISTINCT (product, txn_date, region)), true FROM sales
    UNION ALL SELECT 'product_performance', 'gold', count(DISTINCT product), true FROM sales
    UNION ALL SELECT 'payment_daily', 'gold', count(DISTINCT (txn_date, country, payment_method)), true FROM sales
    UNION ALL
    SELECT 'supplier_performance', 'gold',
        count(DISTINCT supplier_id) + (EXISTS (FROM sales SEMI JOIN orphans USING (franchise_id)))::INTEGER, true
    FROM supplier_rows WHERE is_valid
    UNION ALL
    SELECT 'dq_rules', 'gold', count(DISTINCT (entity, rule)) + (EXISTS (FROM orphans))::INTEGER, false
    FROM (SELECT entity, unnest(failed) AS rule FROM judged)
    UNION ALL SELECT 'dq_entities', 'gold', count(*), false FROM entity_names
)
SELECT table_name, layer, row_count,
    if(holds_sales, (SELECT ifnull(sum(total_price), 0) FROM sales), NULL)::DECIMAL(22, 2) AS revenue
FROM counts
