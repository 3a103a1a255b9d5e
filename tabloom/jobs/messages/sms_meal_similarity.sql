-- The cosine of each message's mean word vector with each meal. (DuckDB)
WITH messages AS (
    SELECT DISTINCT * FROM sms_messages
), tokens AS (
    SELECT * FROM (
        SELECT message_id, unnest(regexp_extract_all(lower(body), '\pL+')) AS word FROM messages
    )
    WHERE word NOT IN (SELECT word FROM lexicon WHERE is_stop)
), usable AS (
    SELECT word, embedding::DOUBLE[] AS vector, sqrt(list_sum([x * x FOR x IN vector])) AS length
    FROM lexicon
    WHERE len(embedding) = 300 AND list_count(embedding) = 300 AND isfinite(length) AND length > 0
), entries AS (
    SELECT word, generate_subscripts(vector, 1) AS axis, unnest(vector) / length AS x FROM usable
), meals AS (
    SELECT
        axis,
        max(x) FILTER (word = 'breakfast') AS breakfast,
        max(x) FILTER (word = 'lunch') AS lunch,
        max(x) FILTER (word = 'dinner') AS dinner
    FROM entries
    GROUP BY axis
), means AS (
    SELECT message_id, axis, avg(x) AS x, count(*) AS n
    FROM tokens JOIN entries USING (word)
    GROUP BY message_id, axis
)
SELECT
    message_id,
    coalesce(max(n), 0) AS n_known,
    sum(x * breakfast) / nullif(sqrt(sum(x * x)), 0) AS sim_breakfast,
    sum(x * lunch) / nullif(sqrt(sum(x * x)), 0) AS sim_lunch,
    sum(x * dinner) / nullif(sqrt(sum(x * x)), 0) AS sim_dinner
FROM messages LEFT JOIN means USING (message_id) LEFT JOIN meals USING (axis)
GROUP BY message_id
