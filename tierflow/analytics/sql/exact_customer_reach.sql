-- uses: shop_sales
SELECT country, sales_date, count(DISTINCT customer_id) FILTER (txn_date = sales_date) AS customers_1d,
    count(DISTINCT customer_id) FILTER (sales_date - txn_date < 7) AS customers_7d,
    count(DISTINCT customer_id) AS customers_to_date
FROM (SELECT DISTINCT country, txn_date AS sales_date FROM shop_sales)
JOIN shop_sales USING (country)
WHERE txn_date <= sales_date
GROUP BY 1, 2
