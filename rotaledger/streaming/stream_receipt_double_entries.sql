SELECT min(id) AS first_id, max(id) AS last_id, count(*) AS entry_count,
       (sum(credit_value) - credit_value)::DECIMAL(30, 2) AS excess_value
FROM receipts
WHERE is_active = 1 AND COLUMNS(* EXCLUDE (group_member_id, entered_at)) IS NOT NULL
GROUP BY groupid, tktno, tkt_suffix, installfrom, installto, receipt_date, credit_value
HAVING count(*) > 1
