WITH RECURSIVE categories AS (
    SELECT code_number AS category_id, category_code, parent_category_id AS parent
    FROM setup_codes
    WHERE kind = 'category'
), descent AS (
    SELECT category_id, if(parent = 0, 'rooted', 'broken') AS state, if(parent = 0, category_id, NULL) AS root_id,
           if(parent = 0, category_code, NULL) AS root_code, if(parent = 0, 0, NULL) AS depth
    FROM categories
    WHERE parent IS NULL OR parent = 0 OR parent NOT IN (SELECT category_id FROM categories)
    UNION ALL
    SELECT categories.category_id, state, root_id, root_code, depth + 1
    FROM descent
    JOIN categories ON parent = descent.category_id AND parent <> 0
)
SELECT category_id, category_code, coalesce(state, 'cycle') AS state, root_id, root_code, depth
FROM categories
LEFT JOIN descent USING (category_id)
