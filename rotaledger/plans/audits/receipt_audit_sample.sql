SELECT r.id AS receipt_id, g.branchid, r.credit_value::DECIMAL(30, 2) AS credit_value,
       sum(r.credit_value) OVER (PARTITION BY g.branchid ORDER BY r.id)::DECIMAL(30, 2)
         AS running_value,
       (floor(running_value)::BIGINT + 75000) // 100000
         - (floor(running_value - r.credit_value)::BIGINT + 75000) // 100000 AS point_count
FROM receipts r
LEFT JOIN chit_groups g ON g.id = r.groupid
WHERE r.is_active = 1 AND r.credit_value > 0
QUALIFY point_count > 0
