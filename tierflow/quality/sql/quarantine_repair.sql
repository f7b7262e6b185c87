-- uses: sale_rows
WITH fixes AS (
    SELECT *,
        trim(raw_record ->> 'datetime', ' ') AS delivered_time,
        CASE WHEN regexp_full_match(delivered_time, '\d\d/\d\d/\d{4} \d\d:\d\d') THEN
            delivered_time[7:10] || '-' || delivered_time[4:5] || '-' || delivered_time[:2]
                || delivered_time[11:] || ':00'
        END AS new_time,
        list_transform([trim(raw_record ->> 'unitprice', ' '), trim(raw_record ->> 'totalprice', ' ')], lambda amount:
            CASE WHEN regexp_full_match(amount, '\$\d+\.\d\d|\d+\.\d\d USD|\d+,\d\d')
                THEN replace(trim(amount, '$ USD'), ',', '.') END) AS new_amounts,
        upper(regexp_replace(raw_record ->> 'paymentmethod', '[ \t]', '', 'g')) AS bare_method,
        CASE WHEN bare_method IN ('VISA', 'MASTERCARD', 'AMEX') AND bare_method <> payment_method
            THEN bare_method END AS new_method
    FROM sale_rows
    WHERE NOT is_valid
), mended AS (
    SELECT transaction_id, _ingested_at, quantity, failed, outcomes,
        concat_ws(',', if(new_time IS NULL, NULL, 'datetime'), if(new_amounts[1] IS NULL, NULL, 'unitprice'),
            if(new_amounts[2] IS NULL, NULL, 'totalprice'), if(new_method IS NULL, NULL, 'paymentmethod'))
            AS fixed_columns,
        if(new_time IS NULL, txn_ts, try_strptime(new_time, '%Y-%m-%d %H:%M:%S')) AS txn_ts,
        ifnull(try_cast(new_amounts[1] AS DECIMAL(10, 2)), unit_price) AS unit_price,
        ifnull(try_cast(new_amounts[2] AS DECIMAL(12, 2)), total_price) AS total_price,
        ifnull(new_method, payment_method) AS payment_method
    FROM fixes
)
SELECT transaction_id, _ingested_at, fixed_columns, txn_ts, unit_price, total_price, payment_method,
    array_to_string(failed, ',') AS rules_before,
    concat_ws(',', outcomes[1], outcomes[2], outcomes[3], outcomes[4], outcomes[5], outcomes[6],
        if(unit_price > 0, NULL, 'unit_price_positive'),
        if(total_price = quantity * unit_price::DECIMAL(22, 2), NULL, 'total_price_matches'),
        if(txn_ts BETWEEN TIMESTAMP '2020-01-01' AND _ingested_at + INTERVAL 24 HOUR, NULL, 'txn_ts_in_range'),
        if(payment_method IN ('VISA', 'MASTERCARD', 'AMEX'), NULL, 'payment_method_valid')) AS rules_after,
    rules_after = '' AS repaired
FROM mended
WHERE fixed_columns <> ''
