-- uses: clean_transactions
SELECT product, first(product) OVER alike AS usual_spelling, transactions, revenue,
    first(transactions) OVER alike AS usual_transactions
FROM (
    SELECT product, count(*) AS transactions, sum(total_price)::DECIMAL(22, 2) AS revenue
    FROM clean_transactions
    GROUP BY 1
)
WINDOW alike AS (
    PARTITION BY lower(regexp_replace(product, '[\s\x0b\p{Z}]', '', 'g')) ORDER BY transactions DESC, product
)
QUALIFY product <> usual_spelling
