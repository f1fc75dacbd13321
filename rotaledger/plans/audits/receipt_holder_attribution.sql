WITH matched AS (
  SELECT r.id AS receipt_id, r.group_member_id,
         last(t.id ORDER BY t.newmem_joiningdate, t.id)
           FILTER (t.newmem_joiningdate <= r.receipt_date) AS transfer_id,
         first(t.group_member_id ORDER BY t.newmem_joiningdate, t.id) AS first_holder_id
  FROM receipts r
  JOIN transfers t
    ON t.groupid = r.groupid AND t.old_tktno = r.tktno AND t.tkt_suffix = r.tkt_suffix
  WHERE r.is_active = 1 AND r.receipt_date IS NOT NULL
    AND t.is_active = 1 AND t.newmember_id IS NOT NULL AND t.newmem_joiningdate IS NOT NULL
  GROUP BY r.id, r.group_member_id
)
SELECT m.receipt_id, m.transfer_id, if(t.id IS NULL, founder.memberid, t.newmember_id) AS held_by,
       payer.memberid AS booked_to, coalesce(held_by <> booked_to, false) AS is_mismatch
FROM matched m
LEFT JOIN transfers t ON t.id = m.transfer_id
LEFT JOIN holders founder ON founder.id = m.first_holder_id
LEFT JOIN holders payer ON payer.id = m.group_member_id
