-- uses: shop_sales
WITH weeks AS (
    SELECT country, date_trunc('week', txn_date)::DATE AS week_start, sum(cents) AS taken,
        sum(if(payment_method = 'VISA', cents, 0)) AS visa,
        sum(if(payment_method = 'MASTERCARD', cents, 0)) AS mastercard,
        sum(if(payment_method = 'AMEX', cents, 0)) AS amex
    FROM shop_sales
    GROUP BY 1, 2
)
SELECT country, week_start, (taken::BIGINT * 0.01)::DECIMAL(22, 2) AS revenue,
    ((20000 * visa + taken) // (2 * taken)) / 100 AS visa_pct,
    ((20000 * mastercard + taken) // (2 * taken)) / 100 AS mastercard_pct,
    ((20000 * amex + taken) // (2 * taken)) / 100 AS amex_pct,
    CASE greatest(visa, mastercard, amex) WHEN amex THEN 'AMEX' WHEN mastercard THEN 'MASTERCARD' ELSE 'VISA' END
        AS leading_method,
    sign(taken - previous) * ((2000 * abs(taken - previous) + previous) // (2 * previous)) / 10 AS growth_pct
FROM weeks
LEFT JOIN (SELECT country, week_start + 7 AS week_start, taken AS previous FROM weeks) USING (country, week_start)
