-- uses: clean_transactions
SELECT franchise_id, count(*) AS transactions,
    list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS p50_seconds,
    list(seconds ORDER BY seconds)[(95 * count(*) + 99) // 100] AS p95_seconds,
    max(seconds) AS max_seconds, count(*) FILTER (seconds > 86400) AS late_transactions
FROM (SELECT *, floor((epoch_us(_ingested_at) - epoch_us(txn_ts)) / 1e6)::BIGINT AS seconds FROM clean_transactions)
GROUP BY 1
