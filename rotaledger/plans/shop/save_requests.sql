-- Each dated request to save a page, once, and whether its sender may do so.
SELECT DISTINCT r.*, granted.resource IS NOT NULL AS allowed
FROM shop_requests r
LEFT JOIN (${staff_rights}) granted
  ON granted.needed = 'modify' AND granted.user_group = r.user_group
 AND granted.resource = r.route[:-6]
WHERE r.requested_at IS NOT NULL AND (r.route LIKE '%.save' OR r.route LIKE '%|save')
