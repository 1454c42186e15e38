WITH readings AS (
    SELECT object_key, asset_class, asset, refused.price AS plain, texts.price AS spelled,
           TRY_CAST((doc -> 'price')::VARCHAR AS DOUBLE) AS aliased, ts,
           epoch(refused.last_modified) - 90 * 86400 AS earliest,
           epoch(refused.last_modified) + 86400 AS latest,
           CASE WHEN regexp_full_match(time_json::VARCHAR, '"[0-9]+"')
                THEN TRY_CAST(trim(time_json::VARCHAR, '"') AS BIGINT) ELSE ts END AS digits,
           CASE WHEN ts <= 9999999999 OR digits BETWEEN earliest AND latest THEN digits
                WHEN digits // 1000 BETWEEN earliest AND latest THEN digits // 1000 END AS seconds
    FROM ($decoded_objects) AS refused
    LEFT JOIN ($text_price_recovery) AS texts USING (object_key, asset_class)
    WHERE reason IS NOT NULL AND asset IS NOT NULL
)
SELECT object_key, asset_class, asset, to_timestamp(seconds) AS quote_time,
       coalesce(plain, spelled, aliased) AS price,
       CASE WHEN plain IS NOT NULL THEN 'number'
            WHEN spelled IS NOT NULL THEN 'text' ELSE 'alias' END AS price_from,
       CASE WHEN ts = seconds THEN 'seconds'
            WHEN digits = seconds THEN 'text' ELSE 'milliseconds' END AS time_from
FROM readings
WHERE price <> 0 AND seconds BETWEEN 1 AND 9999999999
