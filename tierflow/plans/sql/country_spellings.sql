SELECT raw_country, country,
    CASE
        WHEN country IN ('United States', 'Canada') THEN 'North America'
        WHEN country = 'Japan' THEN 'Asia'
        WHEN country = 'Australia' THEN 'Oceania'
        WHEN country IN ('Netherlands', 'Germany', 'Sweden', 'Italy', 'France') THEN 'Europe'
    END AS region
FROM (
    SELECT raw_country, nullif(trim(raw_country, ' '), '') AS bare,
        CASE
            WHEN upper(bare) IN ('US', 'USA', 'U.S.A.') THEN 'United States'
            WHEN upper(bare) = 'UK' THEN 'United Kingdom'
            ELSE array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(lower(bare), ' ')], ' ')
        END AS country
    FROM (SELECT country AS raw_country FROM raw_franchises UNION SELECT country FROM raw_customers)
)
