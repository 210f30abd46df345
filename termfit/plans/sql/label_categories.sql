-- Cleaned postings with the category of their exact title, or null.
SELECT p.posting_id, p.title AS label, c.category
FROM postings p LEFT JOIN title_categories c ON c.title = p.title
WHERE p.posting_id IS NOT NULL AND p.title IS NOT NULL AND p.exp_edu IS NOT NULL
  AND p.description IS NOT NULL AND p.company IS NOT NULL AND p.city IS NOT NULL
  AND p.salary IS NOT NULL AND p.posted_at IS NOT NULL AND p.crawled_at IS NOT NULL
