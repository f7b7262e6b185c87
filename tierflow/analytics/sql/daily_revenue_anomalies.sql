-- uses: franchise_daily
SELECT franchise_id, sales_date, revenue, median_revenue, median_deviation,
    (revenue - median_revenue)::DOUBLE / median_deviation::DOUBLE AS score
FROM franchise_daily
JOIN (
    SELECT franchise_id, median_revenue,
        list_sort([abs(amount - median_revenue) FOR amount IN amounts])[middle]::DECIMAL(22, 2) AS median_deviation
    FROM (
        SELECT franchise_id, list(revenue ORDER BY revenue) AS amounts, (count(*) + 1) // 2 AS middle,
            amounts[middle] AS median_revenue
        FROM franchise_daily
        GROUP BY 1
        HAVING count(*) >= 7
    )
) USING (franchise_id)
WHERE median_deviation > 0 AND abs(revenue - median_revenue) > 5 * median_deviation
