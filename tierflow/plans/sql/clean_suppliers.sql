-- uses: supplier_rows
SELECT supplier_id, supplier_name, ingredient, continent, city, district, size, approved, longitude, latitude,
    '' AS _dq_warnings, _row_hash, _ingested_at
FROM supplier_rows
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY supplier_id ORDER BY _ingested_at DESC, _row_hash DESC) = 1
