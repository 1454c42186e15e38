SELECT crypto, to_timestamp(start) AS window_start, count(*) AS quote_count, avg(usd) AS avg_price,
       stddev_pop(usd) AS volatility,
       CASE WHEN sum(usd::VARCHAR::DECIMAL(38, 20)) <> 0 THEN volatility / avg_price END AS relative_volatility
FROM (
    SELECT *, ts - ts % 900 - unnest([0, 900, 1800, 2700]) AS start
    FROM (SELECT DISTINCT crypto, ts, usd FROM ($valid_messages) WHERE asset_class = 'crypto')
)
GROUP BY crypto, start
