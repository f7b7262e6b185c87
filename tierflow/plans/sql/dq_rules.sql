-- uses: entity_rows, clean_franchises
SELECT entity, rule, severity, count(*) AS failed_records
FROM (
    SELECT entity, unnest(failed) AS rule, 'quarantine' AS severity FROM entity_rows
    UNION ALL
    SELECT 'franchises', _dq_warnings, 'warning' FROM clean_franchises WHERE _dq_warnings <> ''
)
GROUP BY 1, 2, 3
