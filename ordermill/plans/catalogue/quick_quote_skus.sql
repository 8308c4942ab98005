WITH quotable AS (
    FROM setup_codes WHERE kind = 'category' AND category_type_code IN ('QP', 'QC')
), offers AS (
    SELECT regexp_replace(product_code, '^[^-]*-', '') AS code, unnest(category_ids) AS category_id
    FROM products
    WHERE product_type = 'K' AND NOT regexp_matches(product_code, 'A[RL]$')
)
SELECT DISTINCT replace(trim(code, ' '), '"', '&#34;') AS cabinet_code, category_id, child.category_code,
       parent.code_number AS parent_category_id, parent.category_code AS parent_category_code, 0 AS priority
FROM offers
JOIN quotable AS child ON child.code_number = category_id
JOIN quotable AS parent ON parent.code_number = child.parent_category_id
