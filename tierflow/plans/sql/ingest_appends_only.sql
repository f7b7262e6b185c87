-- uses: change_rows
SELECT commit_id, transactionid, customerid, franchiseid, datetime, product, quantity, unitprice, totalprice,
    paymentmethod, 'transaction_changes' AS _source_table, make_timestamp(epoch_us(_arrived_at)) AS _ingested_at
FROM change_rows
WHERE only_appends
