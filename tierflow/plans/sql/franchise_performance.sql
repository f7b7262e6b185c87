-- uses: shop_sales, clean_suppliers
SELECT franchise_id, franchise_name, shop.city, shop.district, country, region, shop.size, supplier_id,
    ifnull(supplier.supplier_name, 'Unknown supplier') AS supplier_name,
    ingredient AS supplier_ingredient, ingredient IS NOT NULL AS supplier_known,
    (taken::BIGINT * 0.01)::DECIMAL(22, 2) AS revenue, transactions, items_sold,
    (((2 * taken + transactions) // (2 * transactions))::BIGINT * 0.01)::DECIMAL(22, 2) AS avg_basket,
    (((2 * taken + open_days) // (2 * open_days))::BIGINT * 0.01)::DECIMAL(22, 2) AS avg_daily_revenue,
    (latest::BIGINT * 0.01)::DECIMAL(22, 2) AS revenue_last_7d,
    (previous::BIGINT * 0.01)::DECIMAL(22, 2) AS revenue_prev_7d,
    sign(latest - previous) * ((2000 * abs(latest - previous) + previous) // nullif(2 * previous, 0)) / 10
        AS growth_pct,
    (1 + count(*) OVER () - count(*) OVER (ORDER BY taken))::INTEGER AS revenue_rank,
    CASE
        WHEN revenue_rank <= 10 THEN 'Top 10'
        WHEN count(*) OVER () - count(*) OVER (ORDER BY taken DESC) < 10 THEN 'Bottom 10'
        ELSE 'Middle'
    END AS performance_band,
    as_of
FROM (
    SELECT franchise_id, franchise_name, city, district, country, region, size, supplier_id, as_of,
        sum(cents) AS taken, count(*) AS transactions, sum(quantity)::BIGINT AS items_sold,
        count(DISTINCT txn_date) AS open_days,
        sum(if(age // 7 = 0, cents, 0)) AS latest, sum(if(age // 7 = 1, cents, 0)) AS previous
    FROM shop_sales
    GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
) shop
LEFT JOIN clean_suppliers supplier USING (supplier_id)
