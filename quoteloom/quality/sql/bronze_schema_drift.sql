SELECT asset_class, field.key AS field_name,
       CASE WHEN field.type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(field.type)
            WHEN field.type = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type,
       count(*) AS object_count, min(last_modified) AS first_seen, max(last_modified) AS last_seen,
       CASE asset_class
            WHEN 'stocks' THEN field.key IN ('c', 'd', 'dp', 'h', 'l', 'o', 'pc', 't', 'symbol', 'fetched_at')
            ELSE field.key IN ('usd', 'usd_market_cap', 'usd_24h_vol', 'usd_24h_change', 'last_updated_at', 'crypto')
       END AS known_field
FROM ($decoded_objects) AS objects, json_each(objects.doc) AS field
GROUP BY ALL
