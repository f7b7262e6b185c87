-- uses: clean_transactions
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS baskets
    FROM (
        SELECT DISTINCT (customer_id, franchise_id, txn_date) AS basket, product
        FROM clean_transactions
        WHERE customer_id IS NOT NULL
    )
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_baskets, a.baskets AS baskets_a,
    b.baskets AS baskets_b, count(*) * (SELECT count(DISTINCT basket) FROM contents) / (a.baskets * b.baskets) AS lift
FROM contents a
JOIN contents b ON a.basket = b.basket AND a.product < b.product
GROUP BY 1, 2, 4, 5
HAVING count(*) >= 2
