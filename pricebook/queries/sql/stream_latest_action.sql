SELECT sku, first(action ORDER BY updated_date DESC, action) AS last_action, max(updated_date) AS last_action_at,
       min(updated_date) AS first_action_at, count(*) AS action_count
FROM product_action
WHERE updated_date IS NOT NULL
GROUP BY sku
