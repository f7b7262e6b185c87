-- uses: customer_rows
SELECT customer_id, first_name, last_name, email, phone_number, city, state, country, continent, postal_zip_code,
    gender, '' AS _dq_warnings, _row_hash, _ingested_at
FROM customer_rows
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingested_at DESC, _row_hash DESC) = 1
