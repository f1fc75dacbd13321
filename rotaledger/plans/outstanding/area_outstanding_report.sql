WITH by_line AS (
  SELECT area_id, sum(amount - balance) AS dividend, sum(amount) AS amount,
         sum(balance) AS balance, sum(late_fee) AS fees, holder_id
  FROM (SELECT DISTINCT * REPLACE (if(late_interest_option = 'Y', late_fee, 0) AS late_fee)
        FROM (${unpaid_estimate_fees}))
  GROUP BY area_id, holder_id
), by_ticket AS (
  SELECT t.area_id, sum(t.running_bal) AS running_bal, sum(l.dividend) AS dividend,
         sum(l.amount) AS amount, sum(l.fees) AS fees, sum(l.balance) AS balance,
         sum(greatest(coalesce(l.balance, 0) - t.running_bal, 0)) AS arrear
  FROM (${ticket_arrears}) t
  LEFT JOIN by_line l USING (holder_id)
  GROUP BY t.area_id
), by_member AS (
  SELECT area_id, sum("others") AS held, sum(debit_others) AS owed
  FROM (${member_unallocated_balance})
  GROUP BY area_id
)
SELECT a.id AS area_id, a.areaname AS area_name,
       coalesce(t.running_bal, 0)::DECIMAL(30, 2) AS running_bal,
       coalesce(m.held, 0)::DECIMAL(30, 2) AS "others",
       coalesce(m.owed, 0)::DECIMAL(30, 2) AS debit_others,
       coalesce(t.dividend, 0)::DECIMAL(30, 6) AS dividend,
       coalesce(t.amount, 0)::DECIMAL(30, 6) AS amount,
       coalesce(t.fees, 0)::DECIMAL(30, 2) AS late_fee_amt,
       coalesce(t.balance, 0)::DECIMAL(30, 6) AS balance,
       coalesce(t.arrear, 0)::DECIMAL(30, 6) AS arrear,
       a.branch_name AS office_branch_name
FROM areas a
LEFT JOIN by_ticket t ON t.area_id = a.id
LEFT JOIN by_member m ON m.area_id = a.id
WHERE a.is_active = 1
