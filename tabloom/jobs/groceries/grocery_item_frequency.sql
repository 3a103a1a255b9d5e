-- Every item's support, and the top twenty. (DuckDB)
WITH baskets AS (
    SELECT
        *,
        list_distinct([
            trim(piece, ' ') FOR piece IN string_split(coalesce(item_list, ''), ',')
            IF trim(piece, ' ') <> ''
        ]) AS items
    FROM (SELECT DISTINCT * FROM grocery_baskets)
), counts AS (
    SELECT
        item,
        count(*) AS n_baskets,
        count(*) / (SELECT count(*) FROM baskets) AS support,
        row_number() OVER (ORDER BY count(*) DESC, item) AS place
    FROM (SELECT unnest(items) AS item FROM baskets)
    GROUP BY item
)
SELECT
    * EXCLUDE (place),
    support >= 0.1 AS is_frequent,
    CASE WHEN place <= 20 THEN place END::INT AS top_rank
FROM counts
