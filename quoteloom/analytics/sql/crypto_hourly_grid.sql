WITH quotes AS (SELECT crypto, usd, epoch(last_updated_at)::BIGINT AS second FROM ($first_coin_quotes))
SELECT crypto, to_timestamp(hour) AS grid_time, arg_max(usd, second) AS usd, hour - max(second) AS age_seconds
FROM (SELECT *, unnest(range(ceil(second / 3600)::BIGINT * 3600, second + 86400, 3600)) AS hour FROM quotes)
WHERE hour <= (SELECT max(second) FROM quotes)
GROUP BY crypto, hour
