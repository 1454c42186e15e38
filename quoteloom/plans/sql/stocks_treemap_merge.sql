SELECT *
FROM (
    (WITH quotes AS ($early_stock_quotes) SELECT *, 1 AS last_run FROM ($stock_tiles))
    UNION ALL
    (WITH quotes AS ($first_stock_quotes) SELECT *, 2 FROM ($stock_tiles))
)
QUALIFY last_run = max(last_run) OVER (PARTITION BY symbol)
