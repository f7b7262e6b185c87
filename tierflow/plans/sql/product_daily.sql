-- uses: shop_sales
SELECT product, txn_date AS sales_date, region, sum(quantity)::BIGINT AS units_sold,
    sum(total_price)::DECIMAL(22, 2) AS revenue, count(*) AS transactions
FROM shop_sales
GROUP BY 1, 2, 3
