-- uses: rejected_rows
SELECT entity, dq_failed_rules, count(*) AS records, count(DISTINCT record_key) AS distinct_keys,
    ((20000 * count(*) + of_entity) // (2 * of_entity)) / 100 AS share_pct,
    min(_ingested_at) AS first_seen, max(_ingested_at) AS last_seen
FROM (SELECT *, count(*) OVER (PARTITION BY entity) AS of_entity FROM rejected_rows)
GROUP BY entity, dq_failed_rules, of_entity
