-- Each message as a sparse tf-idf vector over the 1,000 commonest words. (DuckDB)
WITH messages AS (
    SELECT DISTINCT * FROM sms_messages
), tokens AS (
    SELECT * FROM (
        SELECT message_id, unnest(regexp_extract_all(lower(body), '\pL+')) AS word FROM messages
    )
    WHERE word NOT IN (SELECT word FROM lexicon WHERE is_stop)
), vocabulary AS (
    SELECT
        word,
        (row_number() OVER (ORDER BY count(*) DESC, word) - 1)::INT AS term_id,
        ln(1 + (SELECT count(*) FROM messages) / count(DISTINCT message_id)) AS idf
    FROM tokens
    GROUP BY word
    QUALIFY term_id < 1000
), cells AS (
    SELECT message_id, term_id, count(*) / sum(count(*)) OVER (PARTITION BY message_id) * idf AS w
    FROM tokens JOIN vocabulary USING (word)
    GROUP BY message_id, term_id, idf
)
SELECT
    message_id,
    coalesce(list(term_id ORDER BY term_id) FILTER (term_id IS NOT NULL), []) AS term_ids,
    coalesce(list(w ORDER BY term_id) FILTER (term_id IS NOT NULL), []) AS weights
FROM messages LEFT JOIN cells USING (message_id)
GROUP BY message_id
