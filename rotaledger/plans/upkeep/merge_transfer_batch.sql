WITH kept AS (
  SELECT DISTINCT ON (groupid, old_tktno, tkt_suffix, newmem_joiningdate) *
  FROM transfers
  WHERE is_active = 1 AND COLUMNS(* EXCLUDE (group_member_id)) IS NOT NULL
  ORDER BY id DESC
), opened AS (
  SELECT groupid, old_tktno AS tktno, tkt_suffix, row_number() OVER in_order::INTEGER AS period_no,
         newmember_id AS member_id, newmem_joiningdate AS valid_from,
         lead(newmem_joiningdate) OVER in_order AS valid_to, group_member_id
  FROM kept
  WINDOW in_order AS (PARTITION BY groupid, old_tktno, tkt_suffix ORDER BY newmem_joiningdate)
)
SELECT * EXCLUDE (group_member_id) FROM opened
UNION ALL
SELECT o.groupid, o.tktno, o.tkt_suffix, 0, h.memberid, NULL, o.valid_from
FROM opened o
LEFT JOIN holders h ON h.id = o.group_member_id
WHERE o.period_no = 1
