-- uses: typed_sale_rows
SELECT _ingested_at::DATE AS arrival_date, count(*) AS row_count, count(card_last4) AS card_rows,
    count(DISTINCT card_last4) AS distinct_cards, max(length(card_last4))::INTEGER AS max_card_length,
    count(DISTINCT _row_hash) AS distinct_hashes
FROM typed_sale_rows
GROUP BY 1
