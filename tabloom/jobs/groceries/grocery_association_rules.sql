-- Association rules, from item sets that grow by one item per recursion. (DuckDB)
WITH RECURSIVE baskets AS (
    SELECT
        *,
        list_distinct([
            trim(piece, ' ') FOR piece IN string_split(coalesce(item_list, ''), ',')
            IF trim(piece, ' ') <> ''
        ]) AS items
    FROM (SELECT DISTINCT * FROM grocery_baskets)
), cells AS (
    SELECT basket_id, unnest(items) AS item, (SELECT count(*) FROM baskets) AS total FROM baskets
), holders (basket_id, items) AS (
    SELECT basket_id, [item] FROM cells
    QUALIFY 1000 * count(*) OVER (PARTITION BY item) >= 6 * total
    UNION ALL
    SELECT basket_id, list_append(items, item)
    FROM holders JOIN cells USING (basket_id)
    WHERE item > items[-1] AND len(items) < 10
    QUALIFY 1000 * count(*) OVER (PARTITION BY items, item) >= 6 * total
), itemsets AS (
    SELECT items, count(*) AS n, (SELECT count(*) FROM baskets) AS total FROM holders GROUP BY items
), rules AS (
    SELECT *, [item FOR item IN items IF item <> rhs] AS left_items
    FROM (SELECT *, unnest(items) AS rhs FROM itemsets)
)
SELECT
    array_to_string(left_items, ',') AS lhs,
    rhs,
    rules.n AS n_baskets,
    rules.n / rules.total AS support,
    rules.n / l.n AS confidence,
    rules.n * rules.total / (l.n * r.n) AS lift,
    rank() OVER (ORDER BY lift DESC)::INT AS lift_rank,
    list_contains(rules.items, 'berries') AS has_berries
FROM rules
JOIN itemsets AS l ON l.items = left_items
JOIN itemsets AS r ON r.items = [rhs]
WHERE 4 * rules.n >= l.n
