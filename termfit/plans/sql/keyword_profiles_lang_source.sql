-- Class-level TF-IDF per language: 400-term vocabulary, minimum class frequency 10, top 20, one class per language and source.
WITH tokens AS (
  SELECT lang || '/' || source AS label, unnest(regexp_extract_all(text, '[\p{L}\p{N}][\p{L}\p{N}+#]*')) AS term
  FROM documents WHERE lang IS NOT NULL AND source IS NOT NULL
), kept AS (
  SELECT label, term FROM tokens
  WHERE NOT regexp_matches(term, '[!"#$%&''()*+,\-./:;<>?@\[\\\]^_{|}0-9“”、。【】！（），．：；]')
    AND term NOT IN ('', ' ', 'xa0')
), counts AS (
  SELECT label, term, count(*) AS tf FROM kept GROUP BY label, term
), m AS (
  SELECT count(DISTINCT label) AS m FROM counts
), vocab AS (
  SELECT term, sum(tf) AS total, count(*) AS df FROM counts GROUP BY term
  HAVING count(*) >= 10 ORDER BY total DESC, term LIMIT 400
), scored AS (
  SELECT c.label, c.term, c.tf * ln((m.m + 1.0) / (v.df + 1.0)) AS score
  FROM counts c JOIN vocab v USING (term) CROSS JOIN m
), ranked AS (
  SELECT label, term, score,
         row_number() OVER (PARTITION BY label ORDER BY round(score, 9) DESC, term) AS rank
  FROM scored
)
SELECT label, CAST(rank AS INTEGER) AS rank, term, score FROM ranked WHERE rank <= 20
