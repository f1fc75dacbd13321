SELECT b.holder_id, h.groupid, h.tktno, h.tkt_suffix, h.active_tkt, count(*) AS bookings,
       sum(b.debit)::DECIMAL(30, 6) AS debit, sum(b.credit)::DECIMAL(30, 6) AS credit,
       sum(if(p.holder_id IS NULL, coalesce(u.unclaimed_dividend, 0), p.advance_value))
         ::DECIMAL(30, 6) AS dividend
FROM (${ticket_debit_credit}) b
JOIN holders h ON h.id = b.holder_id
LEFT JOIN (${prepaid_dividend}) p ON p.holder_id = b.holder_id
LEFT JOIN (${unclaimed_dividend}) u
  ON u.groupid = h.groupid AND u.tktno = h.tktno AND u.tkt_suffix = h.tkt_suffix
GROUP BY b.holder_id, h.groupid, h.tktno, h.tkt_suffix, h.active_tkt
