SELECT keyword, coalesce(claims, 0) AS product_count, coalesce(visits, 0) AS request_count,
       CASE WHEN claims IS NULL THEN 'broken' WHEN claims > 1 THEN 'conflict'
            WHEN visits IS NULL THEN 'unused' ELSE 'ok' END AS finding
FROM (SELECT keyword, count(*) AS claims FROM (${product_keywords}) GROUP BY 1)
FULL JOIN (SELECT lower(path) AS keyword, count(*) AS visits
           FROM (${storefront_paths})
           WHERE route IS NULL AND path NOT IN ('', 'index.php')
           GROUP BY 1) USING (keyword)
