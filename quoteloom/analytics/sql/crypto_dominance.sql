SELECT market_day, crypto, market_cap, market_cap / sum(market_cap) OVER (PARTITION BY market_day) AS cap_share,
       (rank() OVER (PARTITION BY market_day ORDER BY market_cap DESC))::INT AS cap_rank,
       usd_24h_vol / market_cap AS volume_ratio
FROM ($coin_caps)
