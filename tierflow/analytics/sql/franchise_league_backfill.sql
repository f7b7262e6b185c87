-- uses: franchise_daily
SELECT as_of, franchise_id, revenue, revenue_last_7d, revenue_prev_7d,
    sign(gain) * ((2000 * abs(gain) + previous) // nullif(2 * previous, 0)) / 10 AS growth_pct,
    (rank() OVER (PARTITION BY as_of ORDER BY revenue DESC))::INTEGER AS revenue_rank
FROM (
    SELECT as_of, franchise_id, sum(taken)::DECIMAL(22, 2) AS revenue,
        sum(if((as_of - sales_date) // 7 = 0, taken, 0))::DECIMAL(22, 2) AS revenue_last_7d,
        sum(if((as_of - sales_date) // 7 = 1, taken, 0))::DECIMAL(22, 2) AS revenue_prev_7d,
        (100 * (revenue_last_7d - revenue_prev_7d))::HUGEINT AS gain, (100 * revenue_prev_7d)::HUGEINT AS previous
    FROM (SELECT DISTINCT sales_date AS as_of FROM franchise_daily)
    JOIN (SELECT franchise_id, sales_date, revenue AS taken FROM franchise_daily) ON sales_date <= as_of
    GROUP BY 1, 2
)
