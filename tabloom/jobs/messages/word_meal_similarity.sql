-- The cosine of every word with each meal. (DuckDB)
WITH usable AS (
    SELECT word, embedding::DOUBLE[] AS vector, sqrt(list_sum([x * x FOR x IN vector])) AS length
    FROM lexicon
    WHERE len(embedding) = 300 AND list_count(embedding) = 300 AND isfinite(length) AND length > 0
)
SELECT
    w.word,
    m.word AS meal,
    list_cosine_similarity(w.vector, m.vector) AS cosine,
    row_number() OVER (
        PARTITION BY w.word
        ORDER BY cosine DESC, list_position(['breakfast', 'lunch', 'dinner'], m.word)
    ) = 1 AS is_nearest
FROM usable AS w JOIN usable AS m ON m.word IN ('breakfast', 'lunch', 'dinner')
