SELECT request_id, if(allowed, 'The settings have been saved.', NULL) AS success,
       if(allowed, NULL, 'You may not modify these settings.') AS error
FROM (${save_requests})
WHERE setting_group IS NOT NULL
