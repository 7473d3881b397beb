SELECT category_id,
    CASE WHEN parent IS NULL THEN 'rooted' WHEN list_contains(path, parent) THEN 'loop' ELSE 'orphaned' END AS state,
    CASE WHEN state != 'loop' THEN ancestor END AS root_id,
    CASE WHEN state != 'loop' THEN len(path) - 1 END::INT AS depth,
    CASE WHEN state != 'loop' THEN path END AS path
FROM category_ancestors a
QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY len(a.path) DESC) = 1
