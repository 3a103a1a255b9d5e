-- Every point of each filter's ROC curve. (DuckDB)
WITH used AS (
    SELECT DISTINCT * FROM filter_scores
    WHERE actual_type IN ('ham', 'spam') AND isfinite(prob_spam) AND prob_spam BETWEEN 0 AND 1
), steps AS (
    SELECT
        model,
        prob_spam AS threshold,
        count(*) FILTER (actual_type = 'spam') AS spam,
        count(*) FILTER (actual_type = 'ham') AS ham
    FROM used
    GROUP BY model, prob_spam
    UNION ALL
    SELECT DISTINCT model, NULL, 0, 0 FROM used
)
SELECT
    model,
    row_number() OVER falling - 1 AS point_no,
    threshold,
    sum(spam) OVER falling::BIGINT AS tp,
    sum(ham) OVER falling::BIGINT AS fp,
    tp / nullif(sum(spam) OVER (PARTITION BY model), 0) AS sensitivity,
    1 - fp / nullif(sum(ham) OVER (PARTITION BY model), 0) AS specificity
FROM steps
WINDOW falling AS (PARTITION BY model ORDER BY threshold DESC NULLS FIRST)
