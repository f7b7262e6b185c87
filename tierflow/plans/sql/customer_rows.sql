-- uses: country_spellings
SELECT *, len(failed) = 0 AS is_valid
FROM (
    SELECT *, list_filter([
        CASE WHEN customer_id IS NULL THEN 'customer_id_not_null' END,
        CASE WHEN regexp_full_match(email, '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}') IS NOT TRUE THEN 'email_valid' END,
        CASE WHEN gender NOT IN ('male', 'female') THEN 'gender_valid' END
    ], lambda rule: rule IS NOT NULL) AS failed
    FROM (
        SELECT customerid AS customer_id,
            array_to_string([upper(word[1]) || word[2:]
                FOR word IN string_split(lower(nullif(trim(r.first_name, ' '), '')), ' ')], ' ') AS first_name,
            array_to_string([upper(word[1]) || word[2:]
                FOR word IN string_split(lower(nullif(trim(r.last_name, ' '), '')), ' ')], ' ') AS last_name,
            lower(nullif(trim(r.email_address, ' '), '')) AS email,
            nullif(trim(r.phone_number, ' '), '') AS phone_number,
            nullif(trim(r.city, ' '), '') AS city,
            nullif(trim(r.state, ' '), '') AS state,
            s.country,
            nullif(trim(r.continent, ' '), '') AS continent,
            nullif(trim(r.postal_zip_code, ' '), '') AS postal_zip_code,
            lower(nullif(trim(r.gender, ' '), '')) AS gender,
            json_merge_patch('{}', to_json(struct_pack(
                r.customerid, r.first_name, r.last_name, r.email_address, r.phone_number, r.address, r.city, r.state,
                r.country, r.continent, r.postal_zip_code, r.gender)))::VARCHAR AS raw_record,
            sha256(raw_record) AS _row_hash,
            make_timestamp(epoch_us(_arrived_at)) AS _ingested_at
        FROM raw_customers r
        LEFT JOIN country_spellings s ON s.raw_country = r.country
    )
)
