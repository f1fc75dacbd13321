WITH settings AS (
  ${admin_settings_save}
), served AS (
  SELECT status.store_id, status.setting_group AS method, n_nationkey AS country_id
  FROM settings status
  LEFT JOIN settings zone
    ON zone.store_id = status.store_id AND zone.setting_group = status.setting_group
   AND zone.setting_key = status.setting_group || '_geo_zone_id'
  JOIN nation ON n_regionkey = try_cast(
    '0' || regexp_extract(coalesce(zone.setting_value, ''), '^ *([0-9]*)', 1) AS BIGINT)
  WHERE status.setting_key = status.setting_group || '_status' AND status.setting_value = '1'
), coverage AS (
  SELECT *,
         (store_id, 'courier', country_id) IN (FROM served) AS can_ship,
         (store_id, 'wallet', country_id) IN (FROM served) AS can_pay
  FROM (SELECT DISTINCT coalesce(store_id, 0) AS store_id FROM shop_requests),
       (SELECT DISTINCT n_nationkey AS country_id FROM nation)
)
SELECT coverage.*, setting_value AS shipping_cost
FROM coverage
LEFT JOIN settings
  ON settings.store_id = coverage.store_id AND can_ship
 AND setting_group = 'courier' AND setting_key = 'courier_cost'
