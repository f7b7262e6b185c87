-- uses: country_spellings
SELECT entity, s.raw_country, s.country, s.region, count(*) AS row_count
FROM (
    SELECT 'franchises' AS entity, country FROM raw_franchises
    UNION ALL
    SELECT 'customers', country FROM raw_customers
) r
JOIN country_spellings s ON s.raw_country IS NOT DISTINCT FROM r.country
GROUP BY 1, 2, 3, 4
