-- uses: sale_versions
SELECT customer_id, franchise_id, min(txn_ts) AS visit_start, max(txn_ts) AS visit_end, count(*) AS sale_rows,
    sum(quantity)::BIGINT AS items_sold, sum(total_price)::DECIMAL(22, 2) AS gross_amount
FROM (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY customer_id, franchise_id ORDER BY txn_ts) AS visit
    FROM (
        SELECT *,
            txn_ts > lag(txn_ts) OVER (PARTITION BY customer_id, franchise_id ORDER BY txn_ts) + INTERVAL 30 MINUTE
                AS paused
        FROM sale_versions
        WHERE customer_id IS NOT NULL
    )
)
GROUP BY customer_id, franchise_id, visit
