-- Baskets per size, and the density of the basket-by-item matrix. (DuckDB)
WITH baskets AS (
    SELECT
        *,
        list_distinct([
            trim(piece, ' ') FOR piece IN string_split(coalesce(item_list, ''), ',')
            IF trim(piece, ' ') <> ''
        ]) AS items
    FROM (SELECT DISTINCT * FROM grocery_baskets)
)
SELECT
    basket_size,
    n_baskets,
    sum(n_baskets) OVER (ORDER BY basket_size) / sum(n_baskets) OVER () AS cumulative_share,
    sum(n_baskets) OVER ()::BIGINT AS total_baskets,
    total_items,
    sum(n_baskets * basket_size) OVER () / total_baskets AS mean_size,
    mean_size / nullif(total_items, 0) AS density
FROM (
    SELECT
        len(items)::INT AS basket_size,
        count(*) AS n_baskets,
        (SELECT count(DISTINCT x) FROM (SELECT unnest(items) AS x FROM baskets)) AS total_items
    FROM baskets
    GROUP BY basket_size
)
