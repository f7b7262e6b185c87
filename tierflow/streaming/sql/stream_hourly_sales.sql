-- uses: sale_versions, clean_franchises
SELECT date_trunc('hour', txn_ts) AS window_start, region, count(*) AS sale_rows, sum(quantity)::BIGINT AS items_sold,
    sum(total_price)::DECIMAL(22, 2) AS gross_amount
FROM sale_versions
JOIN clean_franchises USING (franchise_id)
GROUP BY 1, 2
