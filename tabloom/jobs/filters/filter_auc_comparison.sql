-- Each filter's AUC by rank sums, on all its cases and on the paired ones. (DuckDB)
WITH used AS (
    SELECT DISTINCT * FROM filter_scores
    WHERE actual_type IN ('ham', 'spam') AND isfinite(prob_spam) AND prob_spam BETWEEN 0 AND 1
), scoped AS (
    SELECT *, unnest([false, true][:count(*) OVER (PARTITION BY case_id)]) AS paired
    FROM used
    WHERE model IN ('bayes', 'knn')
), ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM scoped
    WINDOW rising AS (PARTITION BY model, paired ORDER BY prob_spam)
), areas AS (
    SELECT
        model,
        paired,
        count(*) FILTER (actual_type = 'spam') AS spam,
        count(*) FILTER (actual_type = 'ham') AS ham,
        (sum(mid_rank) FILTER (actual_type = 'spam') - spam * (spam + 1) / 2)
            / nullif(spam * ham, 0) AS area
    FROM ranked
    GROUP BY model, paired
)
SELECT
    model,
    coalesce(max(spam) FILTER (NOT paired), 0) AS n_spam,
    coalesce(max(ham) FILTER (NOT paired), 0) AS n_ham,
    max(area) FILTER (NOT paired) AS auc,
    coalesce(max(spam + ham) FILTER (paired), 0) AS n_paired,
    max(area) FILTER (paired) AS auc_paired
FROM (VALUES ('bayes'), ('knn')) AS models (model) LEFT JOIN areas USING (model)
GROUP BY model
