WITH split AS (
  SELECT doc_id, source, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
         list_filter(string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
  FROM documents
), placed AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
  SELECT doc_id, place, word || ' ' || lead(word) OVER text_order || ' ' || lead(word, 2) OVER text_order AS three
  FROM placed WINDOW text_order AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
  SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
  FROM (FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1), range(3) AS steps(step)
  GROUP BY doc_id
), measured AS (
  SELECT doc_id, source, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
         len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
         coalesce(n_repeat_words, 0) AS repeated, n_words < 50 OR 100 * repeated > 50 * n_words AS base_failed,
         base_failed OR 10 * n_symbols > n_words OR 20 * n_dup_lines > n_words
           OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words AS failed
  FROM split LEFT JOIN repeats USING (doc_id)
), hosts AS (
  SELECT source, count(*) AS n, count_if(failed) AS failures, sum(failures) OVER () / sum(n) OVER () AS mean
  FROM measured WHERE source IS NOT NULL GROUP BY source
), prior AS (
  SELECT (sum(n * (failures / n - mean) ^ 2 / (mean * (1 - mean))) - (count(*) - 1))
           / (sum(n) - sum(n * n) / sum(n) - (count(*) - 1)) AS correlation,
         if(correlation > 0, least(greatest(1 / correlation - 1, 5), 1000), 1000) AS weight
  FROM hosts
), rates AS (
  SELECT source, (failures + weight * mean) / (n + weight) AS host_rate FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, repeated AS n_repeat_words, base_failed,
       NOT base_failed AND coalesce(host_rate <= 0.5, true) AS kept, host_rate
FROM measured LEFT JOIN rates USING (source)
