-- One row per basket and item, with the items numbered. (DuckDB)
WITH baskets AS (
    SELECT
        *,
        list_distinct([
            trim(piece, ' ') FOR piece IN string_split(coalesce(item_list, ''), ',')
            IF trim(piece, ' ') <> ''
        ]) AS items
    FROM (SELECT DISTINCT * FROM grocery_baskets)
)
SELECT basket_id, item, dense_rank() OVER (ORDER BY item)::INT AS item_no, basket_size
FROM (SELECT basket_id, unnest(items) AS item, len(items)::INT AS basket_size FROM baskets)
