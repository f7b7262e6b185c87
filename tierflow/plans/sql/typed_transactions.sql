-- uses: typed_sale_rows
SELECT * EXCLUDE (raw_record) FROM typed_sale_rows
