SELECT transactionid AS transaction_id, customerid AS customer_id, franchiseid AS franchise_id,
    CASE
        WHEN regexp_full_match(r.datetime, '\s*\d{4}-\d\d?-\d\d?([ T][\d:.]+)?\s*')
            THEN try_cast(r.datetime AS TIMESTAMP)
        WHEN regexp_full_match(r.datetime, '\s*\d{4}-\d\d?-\d\d?[ T][\d:.]+(Z|[+-][\d:]+)\s*')
            THEN make_timestamp(epoch_us(try_cast(r.datetime AS TIMESTAMPTZ)))
    END AS txn_ts,
    nullif(trim(r.product, ' '), '') AS product,
    CASE WHEN regexp_full_match(r.quantity, '\s*[+-]?\d+\s*') THEN try_cast(r.quantity AS INTEGER) END AS quantity,
    try_cast(r.unitprice AS DECIMAL(10, 2)) AS unit_price,
    try_cast(r.totalprice AS DECIMAL(12, 2)) AS total_price,
    upper(nullif(trim(r.paymentmethod, ' '), '')) AS payment_method,
    right(r.cardnumber, 4) AS card_last4,
    txn_ts::DATE AS txn_date,
    sha256(json_merge_patch('{}', to_json(struct_pack(
        r.transactionid, r.customerid, r.franchiseid, r.datetime, r.product, r.quantity, r.unitprice, r.totalprice,
        r.paymentmethod, r.cardnumber, r.note)))::VARCHAR) AS _row_hash,
    make_timestamp(epoch_us(_arrived_at)) AS _ingested_at,
    json_merge_patch('{}', to_json(struct_pack(
        r.transactionid, r.customerid, r.franchiseid, r.datetime, r.product, r.quantity, r.unitprice, r.totalprice,
        r.paymentmethod, cardnumber := right(r.cardnumber, 4), note := r.note)))::VARCHAR AS raw_record
FROM raw_transactions r
