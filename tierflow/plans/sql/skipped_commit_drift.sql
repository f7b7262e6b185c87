-- uses: apply_change_feed
SELECT transactionid,
    CASE
        WHEN is_current AND ingested_rows = 0 THEN 'missing'
        WHEN NOT is_current AND ingested_rows > 0 THEN 'deleted'
        WHEN is_current AND equal_rows = 0 THEN 'stale'
    END AS drift,
    ingested_rows, last_commit_id
FROM (
    SELECT transactionid, count(now.commit_id) > 0 AS is_current, max(feed.commit_id) AS last_commit_id,
        count(*) FILTER (only_appends) AS ingested_rows,
        count(*) FILTER (only_appends AND feed._row_hash = now._row_hash) AS equal_rows
    FROM change_rows feed
    LEFT JOIN apply_change_feed now USING (transactionid)
    WHERE transactionid IS NOT NULL
    GROUP BY 1
)
WHERE drift IS NOT NULL
