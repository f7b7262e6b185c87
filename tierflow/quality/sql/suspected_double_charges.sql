-- uses: clean_transactions
SELECT transaction_id, lag(transaction_id) OVER alike AS earlier_transaction_id, franchise_id, txn_ts, product,
    total_price, (epoch_us(txn_ts) - epoch_us(lag(txn_ts) OVER alike)) // 1000000 AS seconds_apart
FROM clean_transactions
WHERE trim(card_last4, ' ') <> ''
WINDOW alike AS (
    PARTITION BY franchise_id, customer_id, payment_method, card_last4, product, quantity, total_price
    ORDER BY txn_ts, transaction_id
)
QUALIFY seconds_apart <= 60
