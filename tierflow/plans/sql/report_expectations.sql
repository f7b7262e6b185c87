-- uses: franchise_daily, franchise_performance, payment_daily, dq_entities
SELECT report, expectation, action, passed AS passed_records, judged - passed AS failed_records
FROM (
    SELECT 'franchise_daily' AS report, 'pk_not_null' AS expectation, 'abort' AS action, count(*) AS judged,
        count(*) FILTER (franchise_id IS NOT NULL AND sales_date IS NOT NULL) AS passed
    FROM franchise_daily
    UNION ALL
    SELECT 'franchise_daily', 'non_negative_revenue', 'monitor', count(*), count(*) FILTER (revenue >= 0)
    FROM franchise_daily
    UNION ALL
    SELECT 'franchise_performance', 'pk_not_null', 'abort', count(*), count(franchise_id) FROM franchise_performance
    UNION ALL
    SELECT 'payment_daily', 'known_method', 'monitor', count(*),
        count(*) FILTER (payment_method IN ('VISA', 'MASTERCARD', 'AMEX'))
    FROM payment_daily
    UNION ALL
    SELECT 'dq_entities', 'reconciles', 'monitor', count(*), count(*) FILTER (duplicates_removed >= 0) FROM dq_entities
)
