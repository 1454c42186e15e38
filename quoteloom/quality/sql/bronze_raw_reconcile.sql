SELECT object_key, asset_class, asset, quote_time, name_clash
FROM (
    SELECT *, count(*) OVER (PARTITION BY asset_class, split_part(object_key, '/', -1)) > 1 AS name_clash
    FROM ($decoded_objects)
)
ANTI JOIN ($raw_rows) USING (asset_class, asset, quote_time)
WHERE reason IS NULL
