-- uses: shop_sales
SELECT product, list_price, units_sold, (taken::BIGINT * 0.01)::DECIMAL(22, 2) AS revenue, transactions,
    ((20000 * taken + sum(taken) OVER ()) // (2 * sum(taken) OVER ())) / 100 AS revenue_share_pct,
    (1 + count(*) OVER () - count(*) OVER (ORDER BY taken))::INTEGER AS revenue_rank,
    sign(latest - previous) * ((2000 * abs(latest - previous) + previous) // nullif(2 * previous, 0)) / 10
        AS growth_pct,
    (SELECT region FROM shop_sales sale WHERE sale.product = totals.product
        GROUP BY region ORDER BY sum(cents) DESC, region NULLS LAST LIMIT 1) AS best_region
FROM (
    SELECT product, max(unit_price) AS list_price, sum(quantity)::BIGINT AS units_sold, sum(cents) AS taken,
        count(*) AS transactions,
        sum(if(age // 7 = 0, cents, 0)) AS latest, sum(if(age // 7 = 1, cents, 0)) AS previous
    FROM shop_sales
    GROUP BY 1
) totals
