WITH standing AS (
  SELECT coalesce(store_id, 0) AS store, setting_group, request_id, post
  FROM (${save_requests})
  WHERE allowed AND setting_group IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store, setting_group
                             ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT store AS store_id, setting_group, field.setting_key,
       last(field.setting_value ORDER BY place) AS setting_value, request_id
FROM (SELECT *, unnest(post) AS field, generate_subscripts(post, 1) AS place FROM standing)
WHERE field.setting_key IS NOT NULL
GROUP BY ALL
