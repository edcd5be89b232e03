WITH texts AS (
  SELECT row_number() OVER () AS line, doc_id,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents),
places AS (
  SELECT line, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
  SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS run
  FROM places
  WINDOW ahead AS (PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (
  SELECT *, (run IS NOT NULL AND min(doc_id) OVER (PARTITION BY run) < doc_id) IS TRUE AS repeated
  FROM windows),
covered AS (
  SELECT *, bool_or(repeated) OVER (PARTITION BY line ORDER BY place ROWS 12 PRECEDING) AS removed
  FROM judged)
SELECT texts.doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
  sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (line)
GROUP BY line, texts.doc_id
