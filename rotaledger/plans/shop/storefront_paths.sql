-- Each storefront request, once, with the path of its URL.
SELECT DISTINCT request_id, route,
       trim(regexp_extract(coalesce(url, ''), '^(https?://[^/?#]*)?([^?#]*)', 2), '/') AS path
FROM shop_requests
WHERE user_group IS NULL
