-- Near words are listed pair by pair here, from each word with one code point left out.
WITH RECURSIVE words AS (
    SELECT translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-zÀ-ÿ]+')) AS run FROM documents)
    GROUP BY word
    HAVING length(word) >= 6 AND n >= 5
),
gaps AS (
    SELECT word, place, substr(word, 1, place - 1) || substr(word, place + 1) AS rest
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS place FROM words)
),
pairs AS (
    SELECT a.word, b.word AS other FROM gaps AS a JOIN gaps AS b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT word, rest FROM gaps
    UNION SELECT rest, word FROM gaps
),
formed AS (
    SELECT w.word, w.n, count(o.word) AS n_near,
           CASE WHEN max(o.n) >= 5 * w.n THEN first(o.word ORDER BY o.n DESC, o.word) END AS form,
           CASE WHEN max(o.n) >= 5 * w.n THEN max(o.n) END AS form_n
    FROM words AS w LEFT JOIN pairs USING (word) LEFT JOIN words AS o ON o.word = other
    GROUP BY w.word, w.n
),
chains AS (
    SELECT word, word AS root, form FROM formed
    UNION ALL
    SELECT c.word, f.word, f.form FROM chains AS c JOIN formed AS f ON f.word = c.form
)
SELECT word, f.form, root, n, n_near, form_n FROM formed AS f JOIN chains AS c USING (word) WHERE c.form IS NULL
