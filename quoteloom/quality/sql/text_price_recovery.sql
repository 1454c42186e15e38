WITH texts AS (
    SELECT object_key, asset_class, price_json ->> '$' AS price_text, trim(price_text, ' ') AS trimmed
    FROM ($decoded_objects)
    WHERE json_type(price_json) = 'VARCHAR'
)
SELECT object_key, asset_class, price_text,
       CASE WHEN regexp_full_match(trimmed, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(trimmed AS DOUBLE))
            THEN TRY_CAST(trimmed AS DOUBLE) END AS price,
       coalesce(price <> 0, false) AS usable
FROM texts
