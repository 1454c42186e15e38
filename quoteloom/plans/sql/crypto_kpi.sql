WITH quotes AS ($first_coin_quotes)
SELECT * FROM ($coin_cards)
