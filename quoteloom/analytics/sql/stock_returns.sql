-- The daily stock closes that have a return.
SELECT * FROM ($stock_closes) WHERE daily_return IS NOT NULL
