-- tf-idf of each word of each message. (DuckDB)
WITH messages AS (
    SELECT DISTINCT * FROM sms_messages
), tokens AS (
    SELECT * FROM (
        SELECT message_id, unnest(regexp_extract_all(lower(body), '\pL+')) AS word FROM messages
    )
    WHERE word NOT IN (SELECT word FROM lexicon WHERE is_stop)
)
SELECT *, tf * idf AS tf_idf
FROM (
    SELECT
        message_id,
        word,
        count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY message_id) AS tf,
        ln((SELECT count(DISTINCT message_id) FROM tokens) / count(*) OVER (PARTITION BY word))
            AS idf
    FROM tokens
    GROUP BY message_id, word
)
