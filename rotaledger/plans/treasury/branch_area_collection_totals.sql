SELECT CASE grouping(a.branch_id, m.area_id, m.fcno)
         WHEN 0 THEN 'collector' WHEN 1 THEN 'area' WHEN 3 THEN 'branch' ELSE 'total' END AS grain,
       a.branch_id, m.area_id, m.fcno, count(*) AS receipt_count,
       count(DISTINCT m.id) AS payer_count,
       coalesce(sum(r.credit_value), 0)::DECIMAL(30, 2) AS collected
FROM receipts r
LEFT JOIN holders h ON h.id = r.group_member_id
LEFT JOIN members m ON m.id = h.memberid
LEFT JOIN areas a ON a.id = m.area_id
WHERE r.is_active = 1 AND r.receipt_date::DATE BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'
GROUP BY ROLLUP (a.branch_id, m.area_id, m.fcno)
HAVING count(*) > 0
