-- Counts every phrase of 1 to 3 words on its own, then scores each cut.
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang,
         unnest(string_split_regex(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents
), sequences AS (
  SELECT lang, list_filter(string_split_regex(piece, '[ \t]'), lambda x: x <> '') AS w FROM pieces
), counted AS (
  SELECT lang, m, array_to_string(g, ' ') AS phrase, count(*)::HUGEINT AS a
  FROM (SELECT lang, m, unnest(list_transform(range(1, len(w) - m + 2), lambda i: w[i:i + m - 1])) AS g
        FROM sequences, (VALUES (1), (2), (3)) AS sizes(m)) GROUP BY ALL
), candidates AS (
  SELECT *, string_split(phrase, ' ') AS w FROM counted WHERE m > 1 AND a >= 10
), scored AS (
  SELECT c.lang, c.phrase, c.a, k, l.a AS l, r.a AS r, (1000000 * c.a * c.a) // (l.a * r.a) AS score
  FROM candidates c, (VALUES (1), (2)) AS cuts(k)
  JOIN counted l ON l.lang = c.lang AND l.phrase = array_to_string(c.w[1:k], ' ')
  JOIN counted r ON r.lang = c.lang AND r.phrase = array_to_string(c.w[k + 1:], ' ')
  WHERE k < c.m AND NOT EXISTS (FROM candidates b WHERE b.lang = c.lang AND b.m > c.m AND 100 * b.a >= 50 * c.a
                                AND contains(' ' || b.phrase || ' ', ' ' || c.phrase || ' '))
), cut AS (
  SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
), totals AS (
  SELECT lang, sum(a) AS n FROM counted WHERE m = 1 GROUP BY lang
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, encode(phrase)) AS rank,
       phrase, a::BIGINT AS a, l::BIGINT AS l, r::BIGINT AS r, n::BIGINT AS n, score::BIGINT AS score
FROM cut JOIN totals USING (lang) QUALIFY rank <= 2000
