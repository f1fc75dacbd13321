WITH owing AS (
  SELECT m.area_id, m.id AS member_id, m.mapped_phone,
         (SELECT sum(share) FROM (${open_dues}) d WHERE d.member_id = m.id)
           ::DECIMAL(30, 6) AS overdue,
         (SELECT coalesce(sum(net), 0)
          FROM (${active_entries}) e
          WHERE e.member_id = m.id AND e.transaction_date <= TIMESTAMP '2024-06-30')
           ::DECIMAL(30, 2) AS ledger_balance
  FROM members m
  JOIN areas a ON a.id = m.area_id AND a.is_active = 1
  WHERE m.is_active = 1
)
SELECT area_id,
       row_number() OVER (PARTITION BY area_id ORDER BY ledger_balance - overdue, member_id)
         ::INTEGER AS area_rank,
       member_id, mapped_phone, overdue, ledger_balance,
       (overdue - ledger_balance)::DECIMAL(30, 6) AS net_owed
FROM owing
WHERE overdue > 0 AND overdue > ledger_balance
QUALIFY area_rank <= 10
