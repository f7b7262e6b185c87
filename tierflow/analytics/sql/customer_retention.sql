-- uses: clean_transactions
SELECT cohort_week, ((txn_date - cohort_week) // 7)::INTEGER AS weeks_since,
    count(DISTINCT customer_id) AS active_customers, sum(total_price)::DECIMAL(22, 2) AS revenue, cohort_size,
    ((20000 * active_customers + cohort_size) // (2 * cohort_size)) / 100 AS retention_pct
FROM clean_transactions
JOIN (
    SELECT customer_id, date_trunc('week', min(txn_date))::DATE AS cohort_week,
        count(customer_id) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM clean_transactions
    GROUP BY 1
) USING (customer_id)
GROUP BY 1, 2, 5
