WITH listed AS (
  SELECT run_at::DATE AS run_date, member_id, share,
         row_number() OVER (PARTITION BY holder_id, installno ORDER BY run_at) AS times_listed
  FROM (${dues})
  JOIN range(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) runs (run_at)
    ON due_at <= run_at - INTERVAL 31 DAYS AND coalesce(paid_at > run_at, true)
)
SELECT run_date, member_id,
       row_number() OVER (ORDER BY run_date, lower(a.areaname) NULLS FIRST, area_id NULLS FIRST,
                                   lower(member_name) NULLS FIRST, member_id) AS notice_no,
       area_id, member_name, max(times_listed)::INTEGER AS notice_level, count(*) AS due_count,
       coalesce(sum(share), 0)::DECIMAL(30, 6) AS amount
FROM listed
JOIN members m ON m.id = member_id AND m.is_active = 1
LEFT JOIN areas a ON a.id = m.area_id
GROUP BY run_date, member_id, area_id, member_name, a.areaname
