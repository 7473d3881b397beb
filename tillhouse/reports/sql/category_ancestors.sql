-- Each category with itself and all that its parents lead to, and the path down from there.
WITH RECURSIVE categories AS (
    SELECT entity_id AS id, parent_category_id AS parent FROM current_lookups WHERE entity = 'categories'
), climb AS (
    SELECT id AS category_id, id AS ancestor, parent, [id] AS path FROM categories
    UNION ALL
    SELECT climb.category_id, above.id, above.parent, list_prepend(above.id, climb.path)
    FROM climb
    JOIN categories above ON above.id = climb.parent
    WHERE NOT list_contains(climb.path, above.id)
)
SELECT * FROM climb
