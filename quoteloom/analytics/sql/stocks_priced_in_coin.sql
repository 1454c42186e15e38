WITH coins AS ($first_coin_quotes),
base AS (SELECT crypto FROM coins GROUP BY crypto ORDER BY count(*) DESC, crypto LIMIT 1),
rates AS (SELECT last_updated_at, usd AS rate FROM coins JOIN base USING (crypto) WHERE usd > 0)
SELECT symbol, fetched_at, current_price, (SELECT crypto FROM base) AS crypto,
       CASE WHEN epoch(fetched_at) - epoch(last_updated_at) <= 3600 THEN last_updated_at END AS rate_time,
       CASE WHEN rate_time IS NOT NULL THEN rate END AS usd, current_price / usd AS price_in_coin
FROM ($first_stock_quotes)
ASOF LEFT JOIN rates ON fetched_at >= last_updated_at
