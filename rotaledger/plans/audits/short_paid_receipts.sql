SELECT r.id AS receipt_id, count(*) AS installment_count,
       (sum(c.net_cost) * h.pct)::DECIMAL(30, 6) AS expected,
       (expected - coalesce(r.credit_value, 0))::DECIMAL(30, 6) AS shortfall
FROM receipts r
JOIN (${holder_rows}) h ON h.id = r.group_member_id
JOIN (${installment_costs}) c
  ON c.groupid = r.groupid AND c.installno BETWEEN r.installfrom AND r.installto
WHERE r.is_active = 1
GROUP BY r.id, r.credit_value, h.pct
HAVING shortfall >= 1
