-- uses: shop_sales, clean_customers
SELECT customer_id, country, (taken::BIGINT * 0.01)::DECIMAL(22, 2) AS revenue, transactions, franchises_visited,
    (((2 * taken + transactions) // (2 * transactions))::BIGINT * 0.01)::DECIMAL(22, 2) AS avg_basket, last_sales_date,
    rank() OVER (ORDER BY taken DESC) AS revenue_rank,
    sum(taken) OVER (ORDER BY taken DESC) / sum(taken) OVER () AS running_share
FROM (
    SELECT customer_id, sum(cents) AS taken, count(*) AS transactions,
        count(DISTINCT franchise_id) AS franchises_visited, max(txn_date) AS last_sales_date
    FROM shop_sales
    GROUP BY 1
)
JOIN clean_customers USING (customer_id)
