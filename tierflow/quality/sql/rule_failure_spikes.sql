-- uses: expectation_log
SELECT arrival_date, entity, rule, failed_records, failed_records / judged AS failure_rate,
    failed_before / judged_before AS baseline_rate,
    (failed_records >= 10 AND failed_records * judged_before > 3 * failed_before * judged) IS TRUE AS is_spike
FROM (
    SELECT today.arrival_date, today.entity, today.rule, today.failed_records,
        today.passed_records + today.failed_records AS judged,
        sum(past.failed_records) AS failed_before, sum(past.passed_records + past.failed_records) AS judged_before
    FROM expectation_log today
    LEFT JOIN expectation_log past
        ON past.entity = today.entity AND past.rule = today.rule
        AND today.arrival_date - past.arrival_date BETWEEN 1 AND 7
    GROUP BY 1, 2, 3, 4, 5
)
WHERE failed_records > 0
