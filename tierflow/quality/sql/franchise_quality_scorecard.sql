-- uses: sale_rows, clean_franchises
SELECT feed.franchise_id, franchise_name, raw_rows, rejected_rows,
    ((20000 * rejected_rows + raw_rows) // (2 * raw_rows)) / 100 AS quarantine_pct,
    rule AS top_rule, ifnull(failures, 0) AS top_rule_rows
FROM (
    SELECT franchise_id, count(*) AS raw_rows, count(*) FILTER (NOT is_valid) AS rejected_rows FROM sale_rows GROUP BY 1
) feed
LEFT JOIN clean_franchises shop ON shop.franchise_id = feed.franchise_id
LEFT JOIN (
    SELECT franchise_id, rule, count(*) AS failures
    FROM (SELECT franchise_id, unnest(failed) AS rule FROM sale_rows)
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY franchise_id ORDER BY failures DESC, rule) = 1
) worst ON worst.franchise_id IS NOT DISTINCT FROM feed.franchise_id
