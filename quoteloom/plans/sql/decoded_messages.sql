-- The messages of both topics, with their typed fields.
SELECT *, $typed_fields
FROM (
    SELECT *, $strict_object AS doc
    FROM (
        SELECT *, payload AS text, 'stocks' AS asset_class FROM stock_messages
        UNION ALL
        SELECT *, payload, 'crypto' FROM crypto_messages
    )
)
