-- Each filter's daily confusion counts, accuracy and kappa, in one batch. (DuckDB)
WITH used AS (
    SELECT DISTINCT * FROM filter_scores
    WHERE actual_type IN ('ham', 'spam') AND predict_type IN ('ham', 'spam')
), counts AS (
    SELECT
        model,
        scored_at::DATE AS scored_on,
        count(*) FILTER (actual_type = 'spam' AND predict_type = 'spam') AS tp,
        count(*) FILTER (actual_type = 'ham' AND predict_type = 'spam') AS fp,
        count(*) FILTER (actual_type = 'spam' AND predict_type = 'ham') AS fn,
        count(*) FILTER (actual_type = 'ham' AND predict_type = 'ham') AS tn,
        ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / count(*) ^ 2 AS chance
    FROM used
    WHERE scored_at IS NOT NULL
    GROUP BY model, scored_on
)
SELECT
    * EXCLUDE (chance),
    (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    (accuracy - chance) / nullif(1 - chance, 0) AS kappa
FROM counts
