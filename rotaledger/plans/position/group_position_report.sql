WITH agreements AS (
  SELECT id, agreement.id AS agreement_id
  FROM (SELECT id, unnest(agreements) AS agreement FROM chit_groups)
  WHERE agreement.is_active = 1
), admitted AS (
  SELECT id AS groupid, groupno, branch_name
  FROM chit_groups
  LEFT JOIN agreements USING (id)
  WHERE group_registered_or_not = 0 OR (group_registered_or_not = 1 AND agreement_id > 0)
)
SELECT groupid AS group_id, groupno AS group_no, branch_name AS office_branch_name,
       sum(debit)::DECIMAL(30, 6) AS debit, sum(credit)::DECIMAL(30, 6) AS credit,
       sum(dividend)::DECIMAL(30, 6) AS dividend
FROM admitted
JOIN (${holders_as_of}) USING (groupid)
LEFT JOIN (${ticket_position}) USING (groupid, tktno, tkt_suffix, active_tkt)
GROUP BY groupid, groupno, branch_name
