-- The stretches of each document whose windows of 50 words occur elsewhere, and those whose windows occur earlier.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(len(words) - 49))::INTEGER AS start,
        unnest([array_to_string(words[n + 1:n + 50], ' ') FOR n IN range(len(words) - 49)]) AS passage
    FROM texts
), marked AS (
    SELECT doc_id, start, false AS is_later FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1
    UNION ALL
    SELECT doc_id, start, true FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, start) > 1
), gaps AS (
    SELECT *, start - lag(start) OVER (PARTITION BY doc_id, is_later ORDER BY start) > 50 AS opens FROM marked
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY doc_id, is_later ORDER BY start) AS stretch FROM gaps
), spans AS (
    SELECT doc_id, is_later, {'start': min(start), 'end': max(start) + 50} AS span
    FROM numbered GROUP BY doc_id, is_later, stretch
), listed AS (
    SELECT doc_id, is_later, list(span ORDER BY span) AS spans, sum(span.end - span.start)::BIGINT AS total
    FROM spans GROUP BY doc_id, is_later
)
SELECT texts.doc_id, len(words) AS n_words, coalesce(anywhere.total, 0) AS n_repeated,
    coalesce(later.total, 0) AS n_removable, anywhere.total IS NOT NULL AS has_repeat,
    coalesce(anywhere.spans, []) AS repeated, coalesce(later.spans, []) AS removable
FROM texts
LEFT JOIN listed AS anywhere ON anywhere.doc_id = texts.doc_id AND NOT anywhere.is_later
LEFT JOIN listed AS later ON later.doc_id = texts.doc_id AND later.is_later
