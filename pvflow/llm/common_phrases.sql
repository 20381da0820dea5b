-- The best collocations of every language, from a list of all word positions (DuckDB).
WITH pieces AS (
  SELECT doc_id, coalesce(lang, 'und') AS lang,
         generate_subscripts(p, 1) AS piece, unnest(p) AS words
  FROM (SELECT doc_id, lang, regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
               'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]') AS p FROM documents WHERE text IS NOT NULL)
), split AS (
  SELECT lang, [w FOR w IN regexp_split_to_array(words, '[\x20\x09]+') IF w <> ''] AS w FROM pieces
), grams AS (
  SELECT lang, k AS length, array_to_string(w[i : i + k - 1], ' ') AS phrase
  FROM (SELECT lang, w, unnest(range(1, len(w) + 1)) AS i FROM split), range(1, 5) lengths(k)
  WHERE i + k - 1 <= len(w)
), counted AS (
  SELECT lang, length, phrase, count(*) AS n FROM grams GROUP BY ALL
), totals AS (
  SELECT lang, sum(n)::BIGINT AS n FROM counted WHERE length = 1 GROUP BY lang
), candidates AS (
  SELECT lang, length, phrase, n AS a, string_split(phrase, ' ') AS w FROM counted WHERE length > 1 AND n >= 30
), inner_parts AS (
  SELECT lang, array_to_string(w[i : i + k - 1], ' ') AS phrase, max(a) AS longer
  FROM candidates, range(2, 4) lengths(k), range(1, 4) starts(i)
  WHERE k < length AND i + k - 1 <= length GROUP BY ALL
), cuts AS (
  SELECT c.lang, c.phrase, a, k, l.n AS l, r.n AS r, (2000000::HUGEINT * a // (l.n + r.n))::BIGINT AS score
  FROM candidates c LEFT JOIN inner_parts p ON p.lang = c.lang AND p.phrase = c.phrase, range(1, 4) places(k),
       counted l, counted r
  WHERE (longer IS NULL OR 100 * longer < 80 * a) AND k < c.length
    AND l.lang = c.lang AND l.phrase = array_to_string(w[1 : k], ' ')
    AND r.lang = c.lang AND r.phrase = array_to_string(w[k + 1 : c.length], ' ')
), lowest AS (
  SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER best::INT AS rank, phrase, a, l, r, n, score
FROM lowest JOIN totals USING (lang)
WINDOW best AS (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) QUALIFY row_number() OVER best <= 2000
