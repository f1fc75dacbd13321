WITH views AS (
  SELECT *, trigger_name[6:-8] AS template_name
  FROM (SELECT DISTINCT request_id, coalesce(store_id, 0) AS store_id, requested_at,
               generate_subscripts(fired, 1)::INTEGER AS trigger_no, unnest(fired) AS trigger_name
        FROM shop_requests
        WHERE user_group IS NULL)
  WHERE trigger_name GLOB 'view/*/before'
), saves AS (
  SELECT request_id AS save_id, coalesce(store_id, 0) AS store_id, requested_at,
         [field.setting_value FOR field IN post IF field.setting_key = 'skin_status'][-1] AS status
  FROM (${save_requests})
  WHERE allowed AND setting_group = 'skin'
)
SELECT request_id, trigger_no, v.store_id, template_name, save_id,
       coalesce(status NOT IN ('', '0'), false) AS theme_on,
       if(theme_on AND template_name = 'frame/top', 'extension/skin/', '') || template_name
         AS rendered_name
FROM views v
LEFT JOIN saves s ON s.store_id = v.store_id AND s.requested_at < v.requested_at
QUALIFY row_number() OVER (PARTITION BY request_id, trigger_no
                           ORDER BY s.requested_at DESC, save_id DESC) = 1
