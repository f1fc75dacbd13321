SELECT m.area_id, r.receipt_date::DATE AS receipt_day, a.areaname AS area_name,
       count(*) AS receipt_count, coalesce(sum(r.credit_value), 0)::DECIMAL(30, 2) AS collected
FROM receipts r
LEFT JOIN holders h ON h.id = r.group_member_id
LEFT JOIN members m ON m.id = h.memberid
LEFT JOIN areas a ON a.id = m.area_id
WHERE r.is_active = 1 AND r.receipt_date IS NOT NULL
GROUP BY ALL
