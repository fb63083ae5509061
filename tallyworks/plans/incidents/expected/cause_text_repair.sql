-- Each character becomes its Windows-1252 byte in hex, and only runs of bytes that are valid UTF-8 are decoded.
WITH dashed AS (
    SELECT code, description, replace(description, chr(226) || chr(128) || chr(147), '-') AS text FROM delay_codes
),
encoded AS (
    SELECT code, description, array_to_string([
        CASE WHEN unicode(c) BETWEEN 0 AND 127 OR unicode(c) BETWEEN 160 AND 255 THEN printf('%02X ', unicode(c))
             WHEN unicode(c) > 255 THEN printf('%02X ', 127 + nullif(strpos('€ ‚ƒ„…†‡ˆ‰Š‹Œ Ž  ‘’“”•–—˜™š›œ žŸ', c), 0))
        END FOR c IN string_split(text, '')
    ], '') AS bytes
    FROM dashed
),
decoded AS (
    SELECT code, description, replace(coalesce(array_to_string([
        try(decode(unhex(replace(run, ' ', ''))))
        FOR run IN regexp_extract_all(bytes, '[0-7]\w |[CD]\w [89AB]\w |E\w (?:[89AB]\w ){2}|F\w (?:[89AB]\w ){3}')
    ], ''), ''), '–', '-') AS repaired
    FROM encoded
)
SELECT code, if(description IS NULL, NULL, repaired) AS cause, coalesce(repaired <> description, false) AS changed
FROM decoded
