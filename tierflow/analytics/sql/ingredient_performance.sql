-- uses: franchise_performance
SELECT supplier_ingredient, count(*) AS franchises, sum(revenue)::DECIMAL(22, 2) AS revenue,
    avg(daily) AS mean_daily_revenue, stddev_samp(daily) AS stddev_daily_revenue, avg(daily / peers) AS peer_index
FROM (
    SELECT *, avg_daily_revenue::DOUBLE AS daily, avg(daily) OVER (PARTITION BY size, region) AS peers
    FROM franchise_performance
)
GROUP BY 1
