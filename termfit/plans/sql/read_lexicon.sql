-- Lexicon lines split at the first tab; bad lines skipped; largest frequency per word.
WITH parts AS (
  SELECT trim(substr(line, 1, strpos(line, chr(9)) - 1), ' ') AS word,
         regexp_replace(substr(line, strpos(line, chr(9)) + 1), '^\s+|\s+$', '', 'g') AS freq
  FROM lexicon_lines WHERE strpos(line, chr(9)) > 0
)
SELECT word, max(TRY_CAST(freq AS BIGINT)) AS freq FROM parts
WHERE word <> '' AND regexp_full_match(freq, '[0-9]+') AND TRY_CAST(freq AS BIGINT) IS NOT NULL
GROUP BY word
