-- Active products with their distinct keywords in lower case.
SELECT DISTINCT product_id, lower(keyword) AS keyword
FROM (SELECT product_id, unnest(keywords) AS keyword FROM shop_products WHERE is_active = 1)
WHERE keyword <> ''
