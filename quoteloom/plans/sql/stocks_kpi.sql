WITH quotes AS ($first_stock_quotes)
SELECT * EXCLUDE (fetched_at) FROM ($stock_cards)
