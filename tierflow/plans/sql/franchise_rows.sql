-- uses: country_spellings
SELECT *, len(failed) = 0 AS is_valid
FROM (
    SELECT *, list_filter([
        CASE WHEN franchise_id IS NULL THEN 'franchise_id_not_null' END,
        CASE WHEN franchise_name IS NULL THEN 'franchise_name_not_null' END,
        CASE WHEN country IS NULL THEN 'country_not_null' END,
        CASE WHEN (size IN ('S', 'M', 'L', 'XL', 'XXL')) IS NOT TRUE THEN 'size_valid' END,
        CASE WHEN (abs(latitude) <= 90 AND abs(longitude) <= 180) IS NOT TRUE THEN 'coordinates_in_range' END
    ], lambda rule: rule IS NOT NULL) AS failed
    FROM (
        SELECT franchiseid AS franchise_id,
            nullif(trim(r.name, ' '), '') AS franchise_name,
            nullif(trim(r.city, ' '), '') AS city,
            nullif(trim(r.district, ' '), '') AS district,
            nullif(trim(r.zipcode, ' '), '') AS zipcode,
            s.country,
            upper(nullif(trim(r.size, ' '), '')) AS size,
            try_cast(r.longitude AS DOUBLE) AS longitude,
            try_cast(r.latitude AS DOUBLE) AS latitude,
            supplierid AS supplier_id,
            s.region,
            json_merge_patch('{}', to_json(struct_pack(
                r.franchiseid, r.name, r.city, r.district, r.zipcode, r.country, r.size, r.longitude, r.latitude,
                r.supplierid)))::VARCHAR AS raw_record,
            sha256(raw_record) AS _row_hash,
            make_timestamp(epoch_us(_arrived_at)) AS _ingested_at
        FROM raw_franchises r
        LEFT JOIN country_spellings s ON s.raw_country = r.country
    )
)
