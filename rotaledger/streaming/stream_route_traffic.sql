SELECT date_trunc('hour', requested_at) AS hour_start,
       regexp_replace(replace(coalesce(route, 'common/home'), '|', '.'), '[^\w/.]', '', 'g')
         AS clean_route,
       count(DISTINCT request_id) AS request_count,
       count(DISTINCT request_id) FILTER (user_group IS NOT NULL) AS staff_count
FROM shop_requests
WHERE requested_at IS NOT NULL
GROUP BY ALL
