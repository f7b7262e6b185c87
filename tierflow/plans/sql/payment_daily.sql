-- uses: shop_sales
SELECT txn_date AS sales_date, country, payment_method, region, count(*) AS transactions,
    sum(total_price)::DECIMAL(22, 2) AS revenue
FROM shop_sales
GROUP BY 1, 2, 3, 4
