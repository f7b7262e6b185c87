-- uses: shop_sales
SELECT franchise_id, txn_date + 1 AS gap_start, ifnull(next_day - 1, as_of) AS gap_end,
    (gap_end - txn_date)::INTEGER AS gap_days, if(gap_end = as_of, 'silent', 'resumed') AS status
FROM (
    SELECT *, lead(txn_date) OVER (PARTITION BY franchise_id ORDER BY txn_date) AS next_day
    FROM (SELECT DISTINCT franchise_id, txn_date, as_of FROM shop_sales)
)
WHERE gap_days >= 3
UNION ALL
SELECT franchise_id, NULL, NULL, NULL, 'never' FROM clean_franchises ANTI JOIN shop_sales USING (franchise_id)
