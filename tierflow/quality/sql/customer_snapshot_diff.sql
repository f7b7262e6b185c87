-- uses: clean_customers
SELECT customer_id, if(was.is_valid, 'changed', 'added') AS change_kind,
    if(was.is_valid, ifnull(array_to_string([
        name FOR name IN ['first_name', 'last_name', 'email', 'phone_number', 'city', 'state', 'country', 'continent',
            'postal_zip_code', 'gender']
        IF json_extract_string(to_json(was), name) IS DISTINCT FROM json_extract_string(to_json(today), name)
    ], ','), ''), '') AS changed_columns,
    today._ingested_at
FROM clean_customers today
LEFT JOIN (
    SELECT * FROM customer_rows
    WHERE is_valid AND _ingested_at < '2024-05-01'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingested_at DESC, _row_hash DESC) = 1
) was USING (customer_id)
WHERE change_kind = 'added' OR changed_columns <> ''
