SELECT cart_item_id,
       (SELECT string_agg(step.text, '; ' ORDER BY step.seq NULLS LAST, step.text)
        FROM unnest(instructions) AS listed(step)
       ) AS configuration_instructions
FROM cart_items
