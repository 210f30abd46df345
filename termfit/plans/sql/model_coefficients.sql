-- Every stored slot weight with its role, keyword (null past the literal) and intercept.
WITH squeezed AS (
  SELECT role_id, regexp_replace(replace(replace(keyword_literal, '''', ''), ' ', ''), ',+$', '') AS s FROM roles
), kws AS (
  SELECT role_id, CAST(u.pos - 1 AS INTEGER) AS slot, u.kw AS term
  FROM squeezed, LATERAL (SELECT unnest(string_split(s, ',')) AS kw, generate_subscripts(string_split(s, ','), 1) AS pos) u
  WHERE s <> ''
), w AS (SELECT DISTINCT role_id, slot, weight FROM role_weights)
SELECT w.role_id, r.role_name, w.slot, k.term, w.weight, r.intercept
FROM w JOIN roles r USING (role_id) LEFT JOIN kws k ON k.role_id = w.role_id AND k.slot = w.slot
