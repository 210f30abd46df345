-- 'train' when the first 8 hex digits of md5('split:' || id) fall below 0.7 * 2^32.
SELECT posting_id,
       CASE WHEN ('0x' || substr(md5('split:' || CAST(posting_id AS VARCHAR)), 1, 8))::UBIGINT < 0.7 * 4294967296
            THEN 'train' ELSE 'test' END AS split
FROM postings
WHERE posting_id IS NOT NULL AND title IS NOT NULL AND exp_edu IS NOT NULL
  AND description IS NOT NULL AND company IS NOT NULL AND city IS NOT NULL
  AND salary IS NOT NULL AND posted_at IS NOT NULL AND crawled_at IS NOT NULL
