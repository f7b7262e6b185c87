SELECT *,
    sha256(json_merge_patch('{}', to_json(struct_pack(
        transactionid, customerid, franchiseid, datetime, product, quantity, unitprice, totalprice, paymentmethod,
        cardnumber, note)))::VARCHAR) AS _row_hash,
    bool_and(change_type = 'insert') OVER (PARTITION BY commit_id) AS only_appends
FROM transaction_changes
