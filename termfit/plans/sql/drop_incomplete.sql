-- Postings with no null in any of their nine columns.
SELECT * FROM postings
WHERE posting_id IS NOT NULL AND title IS NOT NULL AND exp_edu IS NOT NULL
  AND description IS NOT NULL AND company IS NOT NULL AND city IS NOT NULL
  AND salary IS NOT NULL AND posted_at IS NOT NULL AND crawled_at IS NOT NULL
