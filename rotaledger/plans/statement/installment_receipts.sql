SELECT r.groupid, r.tktno, r.tkt_suffix, a.installno, min(a.auctiondate) AS due_at,
       r.id AS receipt_id, r.receipt_date, date_sub('day', due_at, r.receipt_date) AS delay_days
FROM (${covering_receipts}) r
JOIN auctions a ON a.groupid = r.groupid AND a.installno BETWEEN r.installfrom AND r.installto
WHERE a.is_active = 1 AND a.auctiondate IS NOT NULL
GROUP BY r.groupid, r.tktno, r.tkt_suffix, a.installno, r.id, r.receipt_date
