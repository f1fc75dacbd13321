SELECT m.id AS member_id, m.member_name,
       row_number() OVER (PARTITION BY m.id ORDER BY h.id)::INTEGER AS ticket_index,
       h.id AS holder_id, h.groupid, h.tktno, h.tkt_suffix, max(r.installto) AS paid_through,
       sum(r.credit_value)::DECIMAL(30, 2) AS received
FROM (${current_holders}) h
JOIN members m ON m.id = h.memberid
LEFT JOIN (${receipts_by_cutoff}) r USING (groupid, tktno, tkt_suffix)
GROUP BY m.id, m.member_name, h.id, h.groupid, h.tktno, h.tkt_suffix
