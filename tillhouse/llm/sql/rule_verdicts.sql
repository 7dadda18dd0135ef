-- Each document's signals, and whether it breaks none of the quality rules.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
windows AS (
    SELECT serial, unnest(list_transform(range(1, len(words) - 1),
                                         lambda i: {'first': i, 'phrase': words[i:i + 2]}),
                          max_depth := 2)
    FROM texts
),
repeated AS (
    SELECT serial, first FROM windows QUALIFY count(*) OVER (PARTITION BY serial, phrase) > 1
),
covered AS (
    SELECT serial, count(DISTINCT first + shift) AS repeat_words
    FROM repeated, range(3) AS shifts(shift)
    GROUP BY serial
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed
           AND word_chars BETWEEN 2 * n_words AND 20 * n_words
           AND 4 * n_symbols <= n_words
           AND 5 * len(regexp_extract_all(body, '\p{Lu}')) <= 2 * word_chars
           AND 2 * len(regexp_extract_all(body, '[0-9]')) <= word_chars
           AND 2 * n_dup_lines <= len(lines) AS kept
FROM texts LEFT JOIN covered USING (serial)
