-- Expression: the column `text` as JSON if it is one standard JSON object, else null.
-- DuckDB also takes NaN, Infinity and trailing commas, so those are looked for outside strings.
CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{')
      AND NOT regexp_matches(regexp_replace(text, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]')
     THEN text END
