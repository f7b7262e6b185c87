-- uses: clean_franchises
SELECT franchise_id, supplier_id, shop._ingested_at, min(s._ingested_at) FILTER (is_valid) AS supplier_known_at,
    CASE
        WHEN supplier_id IS NULL THEN 'no_supplier'
        WHEN bool_or(is_valid) THEN 'resolved'
        WHEN count(is_valid) > 0 THEN 'rejected'
        ELSE 'missing'
    END AS status
FROM clean_franchises shop
LEFT JOIN supplier_rows s USING (supplier_id)
GROUP BY 1, 2, 3
HAVING (supplier_known_at <= shop._ingested_at) IS NOT TRUE
