-- uses: shop_sales
SELECT franchise_id, txn_date AS sales_date, franchise_name, city, country, region, size, supplier_id,
    sum(total_price)::DECIMAL(22, 2) AS revenue, count(*) AS transactions, sum(quantity)::BIGINT AS items_sold,
    count(DISTINCT customer_id) AS customers,
    (((2 * sum(cents) + count(*)) // (2 * count(*)))::BIGINT * 0.01)::DECIMAL(22, 2) AS avg_basket
FROM shop_sales
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
