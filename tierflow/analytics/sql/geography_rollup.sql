-- uses: shop_sales
SELECT
    CASE grouping(region, country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' WHEN 3 THEN 'region' ELSE 'total' END
        AS geo_level,
    region, country, city, sum(total_price)::DECIMAL(22, 2) AS revenue, count(*) AS transactions,
    count(DISTINCT franchise_id) AS franchises, count(DISTINCT customer_id) AS customers
FROM shop_sales
GROUP BY ROLLUP (region, country, city)
HAVING count(*) > 0
