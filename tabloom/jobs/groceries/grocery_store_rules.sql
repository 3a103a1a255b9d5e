-- Item-to-item rules per store, beside the pair's lift in the whole chain. (DuckDB)
WITH baskets AS (
    SELECT
        *,
        list_distinct([
            trim(piece, ' ') FOR piece IN string_split(coalesce(item_list, ''), ',')
            IF trim(piece, ' ') <> ''
        ]) AS items
    FROM (SELECT DISTINCT * FROM grocery_baskets)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY store_id) AS store_size, count(*) OVER () AS chain_size
    FROM baskets
), cells AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY store_id, item) AS in_store,
        count(*) OVER (PARTITION BY item) AS in_chain
    FROM (SELECT basket_id, store_id, store_size, chain_size, unnest(items) AS item FROM sized)
)
SELECT
    l.store_id,
    l.item AS lhs,
    r.item AS rhs,
    count(*) AS n_baskets,
    count(*) / max(l.store_size) AS support,
    count(*) / max(l.in_store) AS confidence,
    confidence / max(r.in_store / r.store_size) AS lift,
    sum(count(*)) OVER (PARTITION BY l.item, r.item) / max(l.in_chain * r.in_chain / r.chain_size)
        AS chain_lift
FROM cells AS l JOIN cells AS r ON l.basket_id = r.basket_id AND l.item <> r.item
GROUP BY l.store_id, l.item, r.item
QUALIFY l.store_id IS NOT NULL AND support >= 0.006 AND confidence >= 0.25
