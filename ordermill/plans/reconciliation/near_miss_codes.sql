WITH written(field, found, codes) AS (
    SELECT 'web_orders.order_status', order_status, ['AO', 'OO', 'D', 'O', 'Q', 'AN', 'AH', 'A1', 'A2'] FROM web_orders
    UNION ALL SELECT 'cart_items.cart_item_status', cart_item_status, ['AO', 'D'] FROM cart_items
    UNION ALL SELECT 'sold_orders.order_type', order_type, ['website', '2020'] FROM sold_orders
    UNION ALL SELECT 'sold_orders.payment_option', payment_option, ['By Phone'] FROM sold_orders
    UNION ALL SELECT 'quote_headers.quote_type', quote_type, ['SQ', '2020SQ'] FROM quote_headers
    UNION ALL SELECT 'customer_accounts.customer_type', customer_type, ['PRO'] FROM customer_accounts
    UNION ALL SELECT 'funnel_facts.status', status, ['Duplicate', 'Training or Test Data'] FROM funnel_facts
    UNION ALL SELECT 'funnel_facts.designer_owner', designer_owner, ['To Be Assigned'] FROM funnel_facts
)
SELECT field, expected, found, count(*) AS row_count
FROM (SELECT field, found, unnest(codes) AS expected FROM written)
WHERE found <> expected AND lower(trim(found, ' ')) = lower(expected) AND strlen(found) = length(found)
GROUP BY ALL
