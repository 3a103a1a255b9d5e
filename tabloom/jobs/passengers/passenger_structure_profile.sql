-- Kind, missing, distinct and commonest values per column. (DuckDB)
WITH described AS (
    SELECT
        column_name,
        row_number() OVER ()::INT AS column_no,
        if(column_type = 'VARCHAR', 'text', 'number') AS kind
    FROM (DESCRIBE passengers)
), counts AS (
    SELECT
        described.*,
        CASE WHEN kind = 'text' THEN text WHEN text NOT LIKE '%nan' THEN (text::DOUBLE + 0)::VARCHAR
        END AS value,
        count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM passengers)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    JOIN described USING (column_name)
    GROUP BY ALL
)
SELECT
    column_name,
    column_no,
    kind,
    sum(n)::BIGINT AS n_rows,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_missing,
    count(value) AS n_distinct,
    first(value ORDER BY n DESC, value) FILTER (kind = 'text' AND value IS NOT NULL) AS top_value,
    max(n) FILTER (kind = 'text' AND value IS NOT NULL) AS top_count
FROM counts
GROUP BY column_name, column_no, kind
