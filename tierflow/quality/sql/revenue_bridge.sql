-- uses: sale_rows
SELECT txn_date AS sales_date, ifnull(sum(total_price), 0)::DECIMAL(22, 2) AS raw_amount,
    ifnull(sum(total_price) FILTER (NOT is_valid), 0)::DECIMAL(22, 2) AS quarantined_amount,
    ifnull(sum(total_price) FILTER (is_valid AND place > 1), 0)::DECIMAL(22, 2) AS superseded_amount,
    ifnull(sum(total_price) FILTER (is_valid AND place = 1), 0)::DECIMAL(22, 2) AS clean_amount,
    count(*) - count(total_price) AS unpriced_rows
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY transaction_id, is_valid ORDER BY _ingested_at DESC, _row_hash DESC) AS place
    FROM sale_rows
)
GROUP BY 1
