-- What the coin messages decode to. Their text is left out, as its spelling is free.
SELECT poll_id, 'crypto-quotes' AS topic, polled AS crypto, usd, ts AS last_updated_at,
       len(list_distinct(json_keys(doc) || ['crypto']))::INT AS field_count
FROM ($decoded_polls)
WHERE asset_class = 'crypto'
