SELECT w.auction_id, w.tktno, w.tkt_suffix, count(DISTINCT a.installno) AS open_count,
       min(a.installno) AS oldest_open,
       (SELECT coalesce(sum(p.debit_value), 0)
        FROM payouts p
        WHERE p.is_active = 1 AND p.groupid = w.groupid AND p.tktno = w.tktno
          AND p.tkt_suffix = w.tkt_suffix)::DECIMAL(30, 2) AS paid_out
FROM (${winning_tickets}) w
JOIN auctions a
  ON a.groupid = w.groupid AND a.is_active = 1
 AND a.auctiondate < w.auctiondate AND a.installno < w.installno
ANTI JOIN receipts r
  ON r.is_active = 1 AND r.receipt_date <= w.auctiondate
 AND r.groupid = w.groupid AND r.tktno = w.tktno AND r.tkt_suffix = w.tkt_suffix
 AND a.installno BETWEEN r.installfrom AND r.installto
GROUP BY w.auction_id, w.groupid, w.tktno, w.tkt_suffix
