-- Word tokens of every document: a letter or digit, then letters, digits, '+' or '#'.
SELECT doc_id, regexp_extract_all(text, '[\p{L}\p{N}][\p{L}\p{N}+#]*') AS tokens
FROM documents
