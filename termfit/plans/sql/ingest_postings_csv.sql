-- The regular expression takes one field at a time: its text, then what ends it.
WITH cuts AS (
  SELECT file_id, regexp_extract_all(content || chr(10), '(?:"(?:[^"]|"")*"|[^",\n]*)[,\n]') AS cuts FROM postings_csv
), fields AS (
  SELECT file_id, unnest(cuts) AS cut, generate_subscripts(cuts, 1) AS i FROM cuts
), placed AS (
  SELECT file_id, i, cut[:-2] AS field,
         count(*) FILTER (WHERE cut[-1] = chr(10)) OVER (PARTITION BY file_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS record
  FROM fields
), numbered AS (
  SELECT file_id, record, row_number() OVER (PARTITION BY file_id, record ORDER BY i) AS col,
         CASE WHEN field = '' THEN NULL WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END AS value
  FROM placed WHERE record > 0
), wide AS (
  SELECT max(value) FILTER (WHERE col = 1) AS posting_id, max(value) FILTER (WHERE col = 2) AS label,
         max(value) FILTER (WHERE col = 3) AS education, max(value) FILTER (WHERE col = 4) AS description,
         count(value) FILTER (WHERE col <= 6) AS present
  FROM numbered GROUP BY file_id, record
), kept AS (
  SELECT posting_id::BIGINT AS posting_id, label, education, replace(replace(description[2:], '"', ''), '''', '') AS text
  FROM wide WHERE present = 6
), ids AS (
  SELECT label, (row_number() OVER (ORDER BY count(*) DESC, label) - 1)::INT AS label_id FROM kept GROUP BY label
)
SELECT posting_id, label, label_id, education, text FROM kept JOIN ids USING (label)
