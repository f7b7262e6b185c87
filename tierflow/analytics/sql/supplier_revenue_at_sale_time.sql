-- uses: shop_sales, franchise_history
SELECT ifnull(known.supplier_id, -1) AS supplier_id, sum(earlier)::DECIMAL(22, 2) AS revenue_at_sale_time,
    sum(today)::DECIMAL(22, 2) AS revenue_current, sum(today - earlier)::DECIMAL(22, 2) AS revenue_shift
FROM (
    SELECT period.supplier_id AS named_id, total_price AS earlier, 0 AS today
    FROM clean_transactions
    JOIN franchise_history AS period USING (franchise_id)
    WHERE (valid_from <= txn_ts OR version_no = 1) AND (valid_to > txn_ts OR valid_to IS NULL)
    UNION ALL
    SELECT supplier_id, 0, total_price FROM shop_sales
)
LEFT JOIN clean_suppliers known ON known.supplier_id = named_id
GROUP BY 1
