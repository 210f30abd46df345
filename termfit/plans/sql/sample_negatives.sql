-- As many non-target rows as the target has, first in md5('neg:' || id) order.
WITH complete AS (
  SELECT posting_id, title AS label FROM postings
  WHERE posting_id IS NOT NULL AND title IS NOT NULL AND exp_edu IS NOT NULL
    AND description IS NOT NULL AND company IS NOT NULL AND city IS NOT NULL
    AND salary IS NOT NULL AND posted_at IS NOT NULL AND crawled_at IS NOT NULL
), n AS (SELECT count(*) AS n FROM complete WHERE label = '产品经理'),
ranked AS (
  SELECT posting_id, label,
         row_number() OVER (ORDER BY ('0x' || substr(md5('neg:' || CAST(posting_id AS VARCHAR)), 1, 8))::UBIGINT, posting_id) AS rn
  FROM complete WHERE label <> '产品经理'
)
SELECT posting_id, label FROM ranked, n WHERE rn <= n.n
