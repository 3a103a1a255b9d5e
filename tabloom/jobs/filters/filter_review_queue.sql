-- The wrong and the unsure cases; scores are rounded half to even as decimals. (DuckDB)
WITH used AS (
    SELECT DISTINCT * FROM filter_scores
    WHERE actual_type IN ('ham', 'spam') AND predict_type IN ('ham', 'spam')
), scaled AS (
    SELECT *, prob_spam::VARCHAR::DECIMAL(25, 20) * 100 AS percent
    FROM used
    WHERE isfinite(prob_spam) AND prob_spam BETWEEN 0 AND 1
)
SELECT
    case_id,
    model,
    actual_type,
    predict_type,
    if(percent % 2 = 0.5, floor(percent), round(percent))::DOUBLE / 100 AS prob_rounded,
    prob_rounded BETWEEN 0.4 AND 0.6 AS is_uncertain,
    actual_type <> predict_type AS is_wrong
FROM scaled
WHERE is_uncertain OR is_wrong
