-- uses: shop_sales
SELECT product, region, list_price, sum(quantity)::BIGINT AS units_sold, sum(total_price)::DECIMAL(22, 2) AS revenue,
    count(*) FILTER (unit_price < list_price) AS discounted_sales,
    (sum(possible - cents)::BIGINT * 0.01)::DECIMAL(22, 2) AS price_gap,
    ((20000 * sum(possible - cents) + sum(possible)) // (2 * sum(possible))) / 100 AS gap_pct
FROM (
    SELECT *, max(unit_price) OVER (PARTITION BY product) AS list_price,
        quantity * (100 * list_price)::BIGINT AS possible
    FROM shop_sales
)
GROUP BY 1, 2, 3
