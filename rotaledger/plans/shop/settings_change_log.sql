WITH saves AS (
  SELECT coalesce(store_id, 0) AS store, setting_group, requested_at, request_id, user_group, post,
         row_number() OVER in_turn AS save_no, lead(request_id) OVER in_turn AS next_id
  FROM (${save_requests})
  WHERE allowed AND setting_group IS NOT NULL
  WINDOW in_turn AS (PARTITION BY coalesce(store_id, 0), setting_group
                     ORDER BY requested_at, request_id)
), kept AS (
  SELECT request_id, next_id, field.setting_key,
         last(field.setting_value ORDER BY place) AS setting_value
  FROM (SELECT *, unnest(post) AS field, generate_subscripts(post, 1) AS place FROM saves)
  WHERE field.setting_key IS NOT NULL
  GROUP BY ALL
), compared AS (
  SELECT coalesce(posted.request_id, replaced.next_id) AS request_id,
         coalesce(posted.setting_key, replaced.setting_key) AS setting_key,
         CASE WHEN replaced.request_id IS NULL THEN 'added'
              WHEN posted.request_id IS NULL THEN 'removed'
              WHEN posted.setting_value IS DISTINCT FROM replaced.setting_value THEN 'changed'
         END AS change,
         replaced.setting_value AS old_value, posted.setting_value AS new_value
  FROM kept posted
  FULL JOIN kept replaced
    ON replaced.next_id = posted.request_id AND replaced.setting_key = posted.setting_key
)
SELECT store AS store_id, setting_group, save_no, requested_at, request_id, user_group,
       setting_key, change, old_value, new_value
FROM saves JOIN compared USING (request_id)
WHERE change IS NOT NULL
