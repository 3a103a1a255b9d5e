-- The spam filter's test errors without and with Laplace smoothing. (DuckDB)
WITH messages AS (
    SELECT DISTINCT * FROM sms_messages
), tokens AS (
    SELECT * FROM (
        SELECT message_id, unnest(regexp_extract_all(lower(body), '\pL+')) AS word FROM messages
    )
    WHERE word NOT IN (SELECT word FROM lexicon WHERE is_stop)
), labelled AS (
    SELECT * FROM messages WHERE sms_type IN ('ham', 'spam')
), training AS (
    SELECT message_id, sms_type = 'spam' AS is_spam FROM labelled
    QUALIFY row_number() OVER (ORDER BY message_id) <= 3 * count(*) OVER () // 4
), vocabulary AS (
    SELECT word FROM tokens SEMI JOIN labelled USING (message_id)
    GROUP BY word ORDER BY count(*) DESC, word LIMIT 1000
), counts AS (
    SELECT
        word,
        count(DISTINCT message_id) FILTER (is_spam) AS in_spam,
        count(DISTINCT message_id) FILTER (NOT is_spam) AS in_ham,
        (SELECT count(*) FROM training WHERE is_spam) AS spam,
        (SELECT count(*) FROM training WHERE NOT is_spam) AS ham
    FROM vocabulary JOIN tokens USING (word) LEFT JOIN training USING (message_id)
    GROUP BY word
), evidence AS (
    SELECT
        *,
        [
            ln(coalesce(nullif((seen[1] + laplace) / (seen[2] + 2 * laplace), 0), 0.001))
            FOR seen
            IN [[in_spam, spam], [in_ham, ham], [spam - in_spam, spam], [ham - in_ham, ham]]
        ] AS logs,
        logs[1] - logs[2] AS present,
        logs[3] - logs[4] AS lacking
    FROM (SELECT *, unnest([0, 1]) AS laplace FROM counts)
), wordless AS (
    SELECT laplace, ln(max(spam / ham)) + sum(lacking) AS log_odds FROM evidence GROUP BY laplace
), scored AS (
    SELECT
        message_id,
        sms_type,
        laplace,
        1 / (1 + exp(-max(log_odds) - coalesce(sum(present - lacking), 0))) AS prob_spam
    FROM (SELECT * FROM messages ANTI JOIN training USING (message_id), wordless)
    LEFT JOIN (SELECT DISTINCT * FROM tokens) USING (message_id)
    LEFT JOIN evidence USING (word, laplace)
    GROUP BY message_id, sms_type, laplace
)
SELECT
    laplace,
    count(*) FILTER (sms_type = 'spam' AND prob_spam > 0.5) AS tp,
    count(*) FILTER (sms_type = 'ham' AND prob_spam > 0.5) AS fp,
    count(*) FILTER (sms_type = 'spam' AND prob_spam <= 0.5) AS fn,
    count(*) FILTER (sms_type = 'ham' AND prob_spam <= 0.5) AS tn,
    (tp + tn) / count(*) AS accuracy
FROM scored SEMI JOIN labelled USING (message_id)
GROUP BY laplace
