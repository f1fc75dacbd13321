WITH resolved AS (
  SELECT request_id, route, first_product,
         CASE WHEN route IS NOT NULL THEN 'parameter'
              WHEN path IN ('', 'index.php') THEN 'default'
              ELSE if(first_product IS NULL, 'not_found', 'keyword') END AS resolved_by,
         replace(CASE resolved_by WHEN 'parameter' THEN route
                                  WHEN 'default' THEN 'common/home'
                                  WHEN 'keyword' THEN 'browse/item'
                                  ELSE 'error/not_found' END, '|', '.') AS target,
         string_split(target, '.') AS parts
  FROM (${storefront_paths})
  LEFT JOIN (SELECT keyword, min(product_id) AS first_product FROM (${product_keywords}) GROUP BY 1)
    ON keyword = lower(path)
)
SELECT request_id, resolved_by, if(resolved_by = 'keyword', first_product, NULL) AS product_id,
       regexp_replace(target, '[^\w/.]', '', 'g') AS clean_route,
       if(len(parts) = 1, target, array_to_string(parts[:-2], '.')) AS controller,
       if(len(parts) = 1, 'index', parts[-1]) AS method_name
FROM resolved
