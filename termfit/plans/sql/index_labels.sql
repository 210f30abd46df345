-- Titles of complete postings numbered by descending count, ties by title.
WITH complete AS (
  SELECT title AS label FROM postings
  WHERE posting_id IS NOT NULL AND title IS NOT NULL AND exp_edu IS NOT NULL
    AND description IS NOT NULL AND company IS NOT NULL AND city IS NOT NULL
    AND salary IS NOT NULL AND posted_at IS NOT NULL AND crawled_at IS NOT NULL
), counts AS (SELECT label, count(*) AS n FROM complete GROUP BY label)
SELECT label, CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS INTEGER) AS label_id, n FROM counts
