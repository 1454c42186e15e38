-- The polls that yield a record, with its typed fields; `polled` is the name asked for.
WITH answers AS (
    SELECT *, $strict_object AS answer
    FROM (
        SELECT 'stocks' AS asset_class, poll_id, symbol AS polled, polled_at, http_status, body AS text
        FROM stock_polls
        UNION ALL
        SELECT 'crypto', poll_id, crypto, polled_at, http_status, body FROM crypto_polls
    )
    WHERE http_status BETWEEN 200 AND 399
),
records AS (
    SELECT *,
           CASE asset_class WHEN 'stocks' THEN answer::JSON
                ELSE answer -> ('/' || replace(replace(polled, '~', '~0'), '/', '~1')) END AS doc
    FROM answers
)
SELECT *, $typed_fields
FROM records
WHERE json_type(doc) = 'OBJECT'
