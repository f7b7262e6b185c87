-- When everything is waiting at once, the earliest of equal rows is the one passed on.
SELECT
    sha256(json_merge_patch('{}', to_json(struct_pack(
        transactionid, customerid, franchiseid, datetime, product, quantity, unitprice, totalprice, paymentmethod,
        cardnumber, note)))::VARCHAR) AS _row_hash,
    transactionid, franchiseid, datetime, totalprice, make_timestamp(epoch_us(min(_arrived_at))) AS _ingested_at
FROM raw_transactions
GROUP BY 1, 2, 3, 4, 5
