SELECT holder_id, member_id, groupid, tktno, tkt_suffix, installno, due_at,
       date_sub('day', due_at, TIMESTAMP '2024-06-30') AS days_overdue,
       share::DECIMAL(30, 6) AS share
FROM (${open_dues})
