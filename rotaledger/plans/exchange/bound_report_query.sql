WITH booked AS (
  SELECT m.fcno, m.area_id, m.member_name, g.branchid, r.credit_value,
         r.receipt_date::DATE AS received_on
  FROM receipts r
  JOIN holders h ON h.id = r.group_member_id
  JOIN members m ON m.id = h.memberid
  LEFT JOIN chit_groups g ON g.id = r.groupid
  WHERE r.is_active = 1
), in_period AS (
  SELECT * FROM booked WHERE received_on BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'
), runs AS (
  SELECT 1 AS run_no, * FROM in_period
  UNION ALL SELECT 2, * FROM booked WHERE branchid = 1 AND year(received_on) IN (2023, 2024)
  UNION ALL SELECT 3, * FROM in_period WHERE area_id IN (1, 2, 3)
  UNION ALL SELECT 5, * FROM in_period WHERE member_name = 'x'' OR ''1''=''1'
)
SELECT run_no, fcno, count(*) AS receipt_count,
       coalesce(sum(credit_value), 0)::DECIMAL(30, 2) AS collected
FROM runs
GROUP BY ALL
