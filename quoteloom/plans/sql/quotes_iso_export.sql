SELECT quote_id, symbol, current_price, change_amount,
       strftime(market_clock, '%Y-%m-%dT%H:%M:%S') AS market_text,
       strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS fetched_text,
       date_trunc('second', market_timestamp) AS market_timestamp,
       date_trunc('second', fetched_at) AS fetched_at
FROM ($first_stock_quotes)
