-- The cleaned posting table: complete rows, cleaned text and title numbers.
WITH complete AS (
  SELECT posting_id, title AS label, exp_edu AS education,
         replace(replace(substr(description, 2), '"', ''), '''', '') AS text
  FROM postings
  WHERE posting_id IS NOT NULL AND title IS NOT NULL AND exp_edu IS NOT NULL
    AND description IS NOT NULL AND company IS NOT NULL AND city IS NOT NULL
    AND salary IS NOT NULL AND posted_at IS NOT NULL AND crawled_at IS NOT NULL
), ids AS (
  SELECT label, CAST(row_number() OVER (ORDER BY count(*) DESC, label) - 1 AS INTEGER) AS label_id
  FROM complete GROUP BY label
)
SELECT posting_id, label, label_id, education, text FROM complete JOIN ids USING (label)
