-- Current holders of unfinished groups with each distinct estimate unpaid at the cutoff.
SELECT h.id AS holder_id, h.groupid, h.tktno, h.tkt_suffix, h.late_interest_option, m.area_id,
       e.instno, e.auctiondate, e.dueamount, g.emdue * h.pct AS amount,
       e.dueamount * h.pct AS balance, DATE '2024-06-30' - e.auctiondate AS days_late
FROM (${current_holders}) h
JOIN members m ON m.id = h.memberid
JOIN chit_groups g ON g.id = h.groupid AND g.is_finished = 0
JOIN (SELECT DISTINCT * FROM estimates WHERE auctiondate <= DATE '2024-06-30') e USING (groupid)
ANTI JOIN (${receipts_by_cutoff}) r
  ON r.groupid = h.groupid AND r.tktno = h.tktno AND r.tkt_suffix = h.tkt_suffix
 AND e.instno BETWEEN r.installfrom AND r.installto
