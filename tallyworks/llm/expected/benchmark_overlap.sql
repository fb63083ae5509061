-- The words of each document that lie in a window of the benchmark, exactly or with up to two words put in.
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    )
), windows AS (
    SELECT id AS item_id, unnest([words[n + 1:n + 10] FOR n IN range(greatest(len(words) - 9, 1))]) AS phrase
    FROM texts WHERE is_item AND len(words) > 0
), places AS (
    SELECT id AS doc_id, unnest(range(len(words))) AS start,
        unnest([words[n + 1:n + 12] FOR n IN range(len(words))]) AS ahead
    FROM texts WHERE NOT is_item
), candidates AS (
    SELECT * FROM (SELECT *, unnest([ahead[1:1], ahead[1:2], ahead[1:3:2], ahead[1:4:3]]) AS opening FROM places)
    JOIN (SELECT *, phrase[1:2] AS opening FROM windows) USING (opening)
), matches AS (
    SELECT doc_id, item_id, start, len(phrase) AS wanted, CASE WHEN list_has_all(ahead, phrase) THEN len(string_split(
        regexp_extract(array_to_string(ahead, ' ') || ' ', '^' || array_to_string(phrase, ' (?:[^ ]+ )*?') || ' '), ' '
    )) - 1 END AS taken
    FROM candidates
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_near, count(DISTINCT place) FILTER (is_exact) AS n_hit,
        list_sort(list(DISTINCT item_id::VARCHAR) FILTER (is_exact AND item_id IS NOT NULL)) AS items
    FROM (SELECT *, taken = wanted AS is_exact, unnest(range(start, start + taken)) AS place FROM matches)
    WHERE taken <= wanted + 2 GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, coalesce(n_hit > 0, false) AS contaminated,
    coalesce(n_near, 0) AS n_near
FROM texts LEFT JOIN covered ON id = doc_id WHERE NOT is_item
