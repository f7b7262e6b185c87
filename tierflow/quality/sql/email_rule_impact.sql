-- uses: sale_rows, clean_customers
SELECT customer_id, if(strict.email IS NULL, 'admitted', 'changed') AS effect, strict.email AS email_now,
    loose.email AS email_after,
    (SELECT count(DISTINCT transaction_id) FROM sale_rows sale
        WHERE sale.customer_id = loose.customer_id AND sale.failed = ['customer_known']) AS released_sales
FROM (
    SELECT * FROM customer_rows
    WHERE (is_valid OR failed = ['email_valid'])
        AND regexp_full_match(email, '[a-z0-9._%+-]+@[a-z0-9.-]+[^\r\n][a-z]{2,}')
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingested_at DESC, _row_hash DESC) = 1
) loose
LEFT JOIN clean_customers AS strict USING (customer_id)
WHERE loose._row_hash IS DISTINCT FROM strict._row_hash
