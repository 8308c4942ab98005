WITH RECURSIVE categories AS (
    SELECT code_number AS category_id, parent_category_id AS parent FROM setup_codes WHERE kind = 'category'
), memberships AS (
    SELECT product_number, unnest(category_ids) AS category_id FROM products
    UNION
    SELECT product_number, parent FROM memberships JOIN categories USING (category_id) WHERE parent <> 0
), ordered AS (
    FROM memberships JOIN cart_items USING (product_number) WHERE cart_item_status <> 'D'
)
SELECT category_id, count(cart_item_id) AS cart_lines, coalesce(sum(quantity), 0)::BIGINT AS pieces,
       coalesce(sum(quantity * quoted_price), 0) AS quoted_amount
FROM categories
LEFT JOIN ordered USING (category_id)
GROUP BY category_id
