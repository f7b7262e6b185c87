-- uses: franchise_rows
SELECT franchise_id, (row_number() OVER periods)::INTEGER AS version_no, franchise_name, country, size, supplier_id,
    _ingested_at AS valid_from, lead(_ingested_at) OVER periods AS valid_to
FROM (
    SELECT * FROM (
        SELECT *, to_json([franchise_name, country, size, supplier_id::VARCHAR]) AS tracked
        FROM franchise_rows
        WHERE is_valid
        QUALIFY row_number() OVER (PARTITION BY franchise_id, _ingested_at ORDER BY _row_hash DESC) = 1
    )
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY franchise_id ORDER BY _ingested_at)
)
WINDOW periods AS (PARTITION BY franchise_id ORDER BY _ingested_at)
