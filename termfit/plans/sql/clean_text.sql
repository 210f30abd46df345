-- Descriptions without their first character and without straight quotes.
SELECT posting_id, replace(replace(substr(description, 2), '"', ''), '''', '') AS text
FROM postings
