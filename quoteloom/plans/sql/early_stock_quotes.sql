-- The quotes that the first of two runs sees. Later loads have higher ids and displace none.
SELECT * FROM ($first_stock_quotes) WHERE loaded_at < TIMESTAMPTZ '2026-02-18 00:00:00+00'
