WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM ($return_correlations) WHERE correlation >= 0.7),
reached (symbol, member) AS (
    SELECT symbol, symbol FROM ($stock_returns) GROUP BY symbol HAVING count(*) >= 20
    UNION
    SELECT reached.symbol, links.peer FROM reached JOIN links ON links.symbol = reached.member
)
SELECT symbol, min(member) AS group_name, count(*) AS group_size FROM reached GROUP BY symbol
