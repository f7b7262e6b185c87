-- uses: entity_rows
WITH delivered AS (
    SELECT 'raw_' || entity AS source_table, _ingested_at::DATE AS arrival_date, count(*) AS n
    FROM entity_rows
    GROUP BY 1, 2
), latest AS (
    SELECT max(arrival_date) AS as_of FROM delivered
), calendar AS (
    SELECT source_table, first_day + unnest(range(as_of - first_day + 1))::INTEGER AS arrival_date, as_of
    FROM (SELECT source_table, min(arrival_date) AS first_day, (FROM latest) AS as_of FROM delivered GROUP BY 1)
)
SELECT source_table, arrival_date, row_count, usual_rows,
    CASE
        WHEN arrival_date = as_of OR usual_rows IS NULL OR usual_rows < 10 THEN 'unjudged'
        WHEN row_count = 0 THEN 'silent'
        WHEN 3 * row_count < usual_rows THEN 'low'
        WHEN row_count > 3 * usual_rows THEN 'high'
        ELSE 'ok'
    END AS status
FROM (
    SELECT today.source_table, today.arrival_date, as_of,
        ifnull(max(n) FILTER (past.arrival_date = today.arrival_date), 0) AS row_count,
        list(n ORDER BY past.arrival_date DESC) FILTER (past.arrival_date < today.arrival_date) AS earlier,
        CASE WHEN len(earlier) >= 3 THEN list_median(earlier[:7]) END AS usual_rows
    FROM calendar today
    JOIN delivered past ON past.source_table = today.source_table AND past.arrival_date <= today.arrival_date
    GROUP BY 1, 2, 3
)
