SELECT unnest([1, 2, 3, 4, 5]) AS stage_no,
       unnest(['install', 'append', 'install', 'uninstall', 'uninstall']) AS stage_name,
       unnest([true, true, true, false, false]) AS table_exists,
       unnest([0, accepted, accepted, NULL, NULL]) AS rows_stored,
       unnest([0, accepted, 0, 0, 0]) AS rows_inserted,
       unnest([0, offered - accepted, 0, 0, 0]) AS rows_rejected
FROM (SELECT count(DISTINCT request_id) AS offered,
             count(DISTINCT request_id) FILTER (requested_at IS NOT NULL AND length(url) <= 255)
               AS accepted
      FROM shop_requests)
