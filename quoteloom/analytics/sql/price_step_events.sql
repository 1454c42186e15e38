WITH RECURSIVE quotes AS MATERIALIZED (SELECT * FROM ($first_stock_quotes) WHERE current_price > 0),
moves (symbol, event_number, fetched_at, current_price, direction) AS (
    SELECT symbol, 0::BIGINT, min(fetched_at), arg_min(current_price, fetched_at), 'start'
    FROM quotes GROUP BY symbol
    UNION ALL
    SELECT moves.symbol, event_number + 1, min(later.fetched_at),
           arg_min(later.current_price, later.fetched_at) AS price,
           CASE WHEN price > moves.current_price THEN 'up' ELSE 'down' END
    FROM moves JOIN quotes AS later ON later.symbol = moves.symbol AND later.fetched_at > moves.fetched_at
    WHERE later.current_price >= moves.current_price * 1.02::DOUBLE
       OR later.current_price <= moves.current_price * 0.98::DOUBLE
    GROUP BY moves.symbol, event_number, moves.current_price
)
SELECT * FROM moves
