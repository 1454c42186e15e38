SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer))::INT AS place,
       peer, correlation, common_days
FROM ($return_correlations)
QUALIFY place <= 5
