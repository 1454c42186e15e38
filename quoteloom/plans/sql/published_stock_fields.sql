-- What the stock messages decode to. Their text is left out, as its spelling is free.
SELECT poll_id, 'stocks-quotes' AS topic, polled AS symbol, floor(epoch(polled_at))::BIGINT AS fetched_at,
       price AS c, len(list_distinct(json_keys(doc) || ['symbol', 'fetched_at']))::INT AS field_count
FROM ($decoded_polls)
WHERE asset_class = 'stocks'
