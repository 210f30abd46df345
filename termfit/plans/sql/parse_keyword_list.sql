-- Keyword literals without quotes and spaces, split on commas, trailing empties dropped.
WITH squeezed AS (
  SELECT role_id, regexp_replace(replace(replace(keyword_literal, '''', ''), ' ', ''), ',+$', '') AS s
  FROM roles WHERE keyword_literal IS NOT NULL
)
SELECT role_id, CAST(u.pos - 1 AS INTEGER) AS slot, u.kw AS keyword
FROM squeezed, LATERAL (SELECT unnest(string_split(s, ',')) AS kw, generate_subscripts(string_split(s, ','), 1) AS pos) u
WHERE s <> ''
