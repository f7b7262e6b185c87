-- uses: franchise_performance
SELECT supplier_id, supplier_name, ingredient, continent, approved, shops AS franchises_supplied,
    (ifnull(taken, 0)::BIGINT * 0.01)::DECIMAL(22, 2) AS revenue,
    (((2 * taken + shops) // nullif(2 * shops, 0))::BIGINT * 0.01)::DECIMAL(22, 2) AS avg_revenue_per_franchise,
    (((2 * daily + shops) // nullif(2 * shops, 0))::BIGINT * 0.01)::DECIMAL(22, 2) AS avg_daily_revenue_per_franchise
FROM (
    SELECT supplier_id, supplier.supplier_name, ingredient, continent, approved, count(franchise_id) AS shops,
        (sum(revenue) * 100)::HUGEINT AS taken, (sum(avg_daily_revenue) * 100)::HUGEINT AS daily
    FROM clean_suppliers supplier
    LEFT JOIN franchise_performance USING (supplier_id)
    GROUP BY 1, 2, 3, 4, 5
    UNION ALL
    SELECT -1, 'Unknown supplier', NULL, NULL, NULL, count(*),
        (sum(revenue) * 100)::HUGEINT, (sum(avg_daily_revenue) * 100)::HUGEINT
    FROM franchise_performance
    WHERE NOT supplier_known
    HAVING count(*) > 0
)
