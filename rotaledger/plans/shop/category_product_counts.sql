SELECT category_id, count(DISTINCT product_id) FILTER (is_active = 1) AS product_count
FROM (SELECT *, unnest(category_ids) AS category_id FROM shop_products)
WHERE category_id IS NOT NULL
GROUP BY category_id
