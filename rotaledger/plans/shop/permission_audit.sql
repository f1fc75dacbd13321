WITH actions AS (
  SELECT DISTINCT request_id, user_group,
         if(len(parts) = 1, parts[1], array_to_string(parts[:-2], '.')) AS resource,
         if(len(parts) > 1 AND parts[-1] = 'save', 'modify', 'access') AS needed
  FROM (SELECT *, string_split(replace(coalesce(route, ''), '|', '.'), '.') AS parts
        FROM shop_requests)
  WHERE user_group IS NOT NULL
)
SELECT actions.*, granted.resource IS NOT NULL AS allowed
FROM actions
LEFT JOIN (${staff_rights}) granted USING (user_group, needed, resource)
