SELECT *, len(failed) = 0 AS is_valid
FROM (
    SELECT *, list_filter([
        CASE WHEN supplier_id IS NULL THEN 'supplier_id_not_null' END,
        CASE WHEN supplier_name IS NULL THEN 'supplier_name_not_null' END,
        CASE WHEN ingredient IS NULL THEN 'ingredient_not_null' END,
        CASE WHEN (approved IN ('Y', 'N')) IS NOT TRUE THEN 'approved_valid' END,
        CASE WHEN (abs(latitude) <= 90 AND abs(longitude) <= 180) IS NOT TRUE THEN 'coordinates_in_range' END
    ], lambda rule: rule IS NOT NULL) AS failed
    FROM (
        SELECT supplierid AS supplier_id,
            nullif(trim(r.name, ' '), '') AS supplier_name,
            lower(nullif(trim(r.ingredient, ' '), '')) AS ingredient,
            nullif(trim(r.continent, ' '), '') AS continent,
            nullif(trim(r.city, ' '), '') AS city,
            nullif(trim(r.district, ' '), '') AS district,
            upper(nullif(trim(r.size, ' '), '')) AS size,
            upper(nullif(trim(r.approved, ' '), '')) AS approved,
            try_cast(r.longitude AS DOUBLE) AS longitude,
            try_cast(r.latitude AS DOUBLE) AS latitude,
            json_merge_patch('{}', to_json(struct_pack(
                r.supplierid, r.name, r.ingredient, r.continent, r.city, r.district, r.size, r.approved,
                r.longitude, r.latitude)))::VARCHAR AS raw_record,
            sha256(raw_record) AS _row_hash,
            make_timestamp(epoch_us(_arrived_at)) AS _ingested_at
        FROM raw_suppliers r
    )
)
