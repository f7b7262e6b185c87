-- uses: sale_rows
SELECT _ingested_at::DATE AS arrival_date, ifnull(array_to_string(failed, ','), '') AS dq_failed_rules,
    if(is_valid, 'valid', 'rejected') AS route, count(*) AS row_count,
    ifnull(sum(total_price), 0)::DECIMAL(22, 2) AS amount
FROM sale_rows
GROUP BY 1, 2, 3
