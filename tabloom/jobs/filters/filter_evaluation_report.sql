-- Each filter's confusion counts and class metrics. (DuckDB)
WITH used AS (
    SELECT DISTINCT * FROM filter_scores
    WHERE actual_type IN ('ham', 'spam') AND predict_type IN ('ham', 'spam')
), counts AS (
    SELECT
        model,
        count(*) AS n,
        count(*) FILTER (actual_type = 'spam' AND predict_type = 'spam') AS tp,
        count(*) FILTER (actual_type = 'ham' AND predict_type = 'spam') AS fp,
        count(*) FILTER (actual_type = 'spam' AND predict_type = 'ham') AS fn,
        count(*) FILTER (actual_type = 'ham' AND predict_type = 'ham') AS tn,
        ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / count(*) ^ 2 AS chance
    FROM used
    GROUP BY model
)
SELECT
    * EXCLUDE (chance),
    (tp + tn) / n AS accuracy,
    (fp + fn) / n AS error_rate,
    tp / nullif(tp + fn, 0) AS sensitivity,
    tn / nullif(tn + fp, 0) AS specificity,
    tp / nullif(tp + fp, 0) AS ppv,
    tn / nullif(tn + fn, 0) AS npv,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f_measure,
    (tp + fp) / n AS detection_prevalence,
    (sensitivity + specificity) / 2 AS balanced_accuracy,
    sensitivity + specificity - 1 AS j_index,
    (accuracy - chance) / nullif(1 - chance, 0) AS kappa,
    (tp * tn - fp * fn)
        / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0) AS mcc
FROM counts
