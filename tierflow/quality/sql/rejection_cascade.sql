-- uses: entity_rows
SELECT parent_entity, parent_id, if(rules IS NULL, 'missing', 'rejected') AS cause, ifnull(rules, '') AS parent_rules,
    count(*) AS blocked_rows, count(*) FILTER (len(failed) = 1) AS sole_cause_rows,
    ifnull(sum(total_price) FILTER (len(failed) = 1), 0)::DECIMAL(22, 2) AS sole_cause_amount
FROM (
    SELECT 'franchises' AS parent_entity, franchise_id AS parent_id, failed, total_price
    FROM sale_rows WHERE list_contains(failed, 'franchise_known')
    UNION ALL
    SELECT 'customers', customer_id, failed, total_price FROM sale_rows WHERE list_contains(failed, 'customer_known')
)
LEFT JOIN (
    SELECT entity AS parent_entity, record_id AS parent_id, string_agg(DISTINCT rule, ',' ORDER BY rule) AS rules
    FROM (SELECT entity, record_id, unnest(failed) AS rule FROM entity_rows)
    GROUP BY 1, 2
) USING (parent_entity, parent_id)
GROUP BY parent_entity, parent_id, rules
