-- uses: change_rows
SELECT transactionid, commit_id, customerid, franchiseid, datetime, product, quantity, unitprice, totalprice,
    paymentmethod, _row_hash
FROM (
    SELECT * FROM change_rows
    WHERE transactionid IS NOT NULL AND change_type IN ('insert', 'update', 'delete')
    QUALIFY commit_id = max(commit_id) OVER (PARTITION BY transactionid)
)
WHERE change_type <> 'delete'
QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY _row_hash DESC) = 1
