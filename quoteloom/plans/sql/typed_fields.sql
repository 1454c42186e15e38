-- Select list: the typed fields of the JSON column `doc`, whose kind is `asset_class`.
CASE asset_class WHEN 'stocks' THEN doc -> 'symbol' ELSE doc -> 'crypto' END AS name_json,
CASE asset_class WHEN 'stocks' THEN doc -> 'c' ELSE doc -> 'usd' END AS price_json,
CASE asset_class WHEN 'stocks' THEN doc -> 'fetched_at' ELSE doc -> 'last_updated_at' END AS time_json,
CASE WHEN json_type(name_json) = 'VARCHAR' THEN name_json ->> '$' END AS asset,
TRY_CAST(price_json::VARCHAR AS DOUBLE) AS price,
CASE WHEN json_type(time_json) LIKE '%BIGINT' THEN TRY_CAST(time_json::VARCHAR AS BIGINT) END AS ts,
CASE WHEN ts BETWEEN 1 AND 9999999999 THEN to_timestamp(ts) END AS quote_time,
CASE WHEN json_type(doc -> 't') LIKE '%BIGINT' THEN TRY_CAST((doc -> 't')::VARCHAR AS BIGINT) END AS t,
CASE WHEN t BETWEEN 0 AND 9999999999 THEN to_timestamp(t) END AS market_timestamp,
TRY_CAST((doc -> 'd')::VARCHAR AS DOUBLE) AS change_amount,
TRY_CAST((doc -> 'dp')::VARCHAR AS DOUBLE) AS change_percent,
TRY_CAST((doc -> 'h')::VARCHAR AS DOUBLE) AS day_high,
TRY_CAST((doc -> 'l')::VARCHAR AS DOUBLE) AS day_low,
TRY_CAST((doc -> 'o')::VARCHAR AS DOUBLE) AS day_open,
TRY_CAST((doc -> 'pc')::VARCHAR AS DOUBLE) AS prev_close,
TRY_CAST((doc -> 'usd_market_cap')::VARCHAR AS DOUBLE) AS usd_market_cap,
TRY_CAST((doc -> 'usd_24h_vol')::VARCHAR AS DOUBLE) AS usd_24h_vol,
TRY_CAST((doc -> 'usd_24h_change')::VARCHAR AS DOUBLE) AS usd_24h_change,
asset AS symbol, price AS current_price, quote_time AS fetched_at,
asset AS crypto, price AS usd, quote_time AS last_updated_at,
CASE WHEN doc IS NULL THEN 'malformed'
     WHEN asset IS NULL THEN 'no_name'
     WHEN coalesce(price, 0) = 0 THEN 'bad_price'
     WHEN quote_time IS NULL THEN 'bad_time' END AS reason
