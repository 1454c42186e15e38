WITH quotes AS (SELECT *, epoch(last_updated_at) AS second FROM ($first_coin_quotes) WHERE usd > 0)
SELECT quote.crypto, quote.last_updated_at, quote.usd_24h_change AS reported_change,
       CASE WHEN quote.second - base.second <= 25 * 3600 THEN base.last_updated_at END AS base_time,
       CASE WHEN base_time IS NOT NULL THEN base.usd END AS base_usd,
       100 * (quote.usd / base_usd - 1) AS computed_change
FROM quotes AS quote
ASOF LEFT JOIN quotes AS base ON quote.crypto = base.crypto AND quote.second - 24 * 3600 >= base.second
