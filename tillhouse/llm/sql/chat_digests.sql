-- What must be read back from each formatted conversation: its turns, and the assistant's texts.
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS speaker, coalesce(text, '') AS said
    FROM conversations
),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(speaker || chr(10) || said || chr(10), ''
                      ORDER BY turn NULLS LAST, speaker, said) AS everything,
           coalesce(string_agg(said, '' ORDER BY turn NULLS LAST, speaker, said)
                        FILTER (speaker = 'assistant'), '') AS trained
    FROM turns
    GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(everything) AS turns_sha256,
       length(trained) AS loss_chars, sha256(trained) AS loss_sha256
FROM joined
