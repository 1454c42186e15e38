WITH caps AS ($coin_caps)
SELECT today.market_day, count(earlier.crypto) AS member_count,
       coalesce(sum(earlier.market_cap * today.usd / earlier.usd) / sum(earlier.market_cap) - 1, 0) AS index_return,
       100 * product(1 + index_return) OVER (ORDER BY today.market_day) AS index_level
FROM caps AS today
LEFT JOIN caps AS earlier ON earlier.crypto = today.crypto AND earlier.market_day = today.market_day - 1
GROUP BY today.market_day
