WITH requests AS (
  SELECT * REPLACE (coalesce(store_id, 0) AS store_id) FROM shop_requests
), standing AS (
  SELECT DISTINCT ON (store_id, setting_group) *
  FROM requests
  WHERE user_group = 'owner' AND setting_group IS NOT NULL AND requested_at IS NOT NULL
  ORDER BY requested_at DESC, request_id DESC
), settings AS (
  SELECT store_id, field.setting_key AS name,
         last(field.setting_value ORDER BY requested_at, request_id, place) AS content
  FROM (SELECT *, unnest(post) AS field, generate_subscripts(post, 1) AS place FROM standing)
  GROUP BY ALL
)
SELECT store_id, count(name) AS setting_count,
       max(content) FILTER (name = 'banner_status') AS banner_status,
       max(content) FILTER (name = 'banner_title') AS banner_title,
       max(content) FILTER (name = 'courier_cost') AS courier_cost,
       max(content) FILTER (name = 'wallet_geo_zone_id') AS wallet_geo_zone_id
FROM (SELECT DISTINCT store_id FROM requests)
LEFT JOIN settings USING (store_id)
GROUP BY store_id
