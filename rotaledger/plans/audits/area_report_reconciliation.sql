SELECT a.id AS area_id, count(holder_id) AS holder_count,
       count(*) FILTER (outstanding_balance != collection_balance) AS differing_count,
       coalesce(sum(COLUMNS('.*_(balance|effect)')), 0)::DECIMAL(30, 6) AS '\0'
FROM areas a
LEFT JOIN (${holder_reconciliation}) h ON h.area_id = a.id
WHERE a.is_active = 1
GROUP BY a.id
