-- uses: shop_sales
SELECT franchise_id, (row_number() OVER (PARTITION BY franchise_id ORDER BY taken DESC, product))::INTEGER AS position,
    product, (taken::BIGINT * 0.01)::DECIMAL(22, 2) AS revenue, units_sold,
    ((20000 * taken + sum(taken) OVER shop) // (2 * sum(taken) OVER shop)) / 100 AS share_pct
FROM (
    SELECT franchise_id, product, sum(cents) AS taken, sum(quantity)::BIGINT AS units_sold
    FROM shop_sales
    GROUP BY 1, 2
)
WINDOW shop AS (PARTITION BY franchise_id)
QUALIFY position <= 3
