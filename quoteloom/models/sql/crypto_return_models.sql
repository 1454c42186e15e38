WITH closes AS (
    SELECT crypto, market_day, arg_max(usd, last_updated_at) AS close_price
    FROM ($first_coin_quotes)
    WHERE usd > 0
    GROUP BY crypto, market_day
),
returns AS (
    SELECT today.*, ln(today.close_price / before.close_price) AS r
    FROM closes AS today
    JOIN closes AS before ON before.crypto = today.crypto AND before.market_day = today.market_day - 1
),
pairs AS (
    SELECT today.crypto, before.r AS x, today.r AS y
    FROM returns AS today
    JOIN returns AS before ON before.crypto = today.crypto AND before.market_day = today.market_day - 1
),
lines AS (
    SELECT crypto, count(*) AS pair_count, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM pairs GROUP BY crypto HAVING pair_count >= 12 AND min(x) < max(x)
),
latest AS (SELECT * FROM returns QUALIFY market_day = max(market_day) OVER (PARTITION BY crypto))
SELECT crypto, pair_count, intercept, slope, sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse,
       market_day AS last_day, close_price * exp(intercept + slope * r) AS forecast_close
FROM lines JOIN pairs USING (crypto) JOIN latest USING (crypto)
GROUP BY ALL
