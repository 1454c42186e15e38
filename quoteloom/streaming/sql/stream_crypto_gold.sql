WITH quotes AS (SELECT * FROM ($first_messages) WHERE asset_class = 'crypto')
SELECT * FROM ($coin_cards) LEFT JOIN ($coin_tiles) USING (crypto)
