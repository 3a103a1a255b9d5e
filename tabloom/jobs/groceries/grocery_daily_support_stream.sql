-- Each item's daily support, in one batch. (DuckDB)
WITH baskets AS (
    SELECT
        *,
        list_distinct([
            trim(piece, ' ') FOR piece IN string_split(coalesce(item_list, ''), ',')
            IF trim(piece, ' ') <> ''
        ]) AS items
    FROM (SELECT DISTINCT * FROM grocery_baskets)
), dated AS (
    SELECT sold_at::DATE AS sold_on, items, count(*) OVER (PARTITION BY sold_on) AS day_baskets
    FROM baskets
    WHERE sold_at IS NOT NULL
)
SELECT sold_on, item, count(*) AS n_baskets, day_baskets, count(*) / day_baskets AS support
FROM (SELECT sold_on, day_baskets, unnest(items) AS item FROM dated)
GROUP BY sold_on, item, day_baskets
