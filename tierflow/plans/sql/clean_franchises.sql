-- uses: franchise_rows, clean_suppliers
SELECT franchise_id, franchise_name, city, district, zipcode, country, size, longitude, latitude, supplier_id, region,
    CASE WHEN supplier_id IN (SELECT supplier_id FROM clean_suppliers) THEN '' ELSE 'supplier_known' END
        AS _dq_warnings,
    _row_hash, _ingested_at
FROM franchise_rows
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY franchise_id ORDER BY _ingested_at DESC, _row_hash DESC) = 1
