-- Each current holder of a known group with each auctioned installment and its first payment.
SELECT h.id AS holder_id, h.memberid AS member_id, h.groupid, h.tktno, h.tkt_suffix, g.branchid,
       g.emdue * h.pct AS share, s.installno, s.due_at,
       (SELECT min(r.receipt_date)
        FROM receipts r
        WHERE r.is_active = 1
          AND r.groupid = h.groupid AND r.tktno = h.tktno AND r.tkt_suffix = h.tkt_suffix
          AND s.installno BETWEEN r.installfrom AND r.installto) AS paid_at
FROM (${current_holders}) h
JOIN chit_groups g ON g.id = h.groupid
JOIN (SELECT groupid, installno, min(auctiondate) AS due_at
      FROM auctions
      WHERE is_active = 1 AND installno IS NOT NULL AND auctiondate IS NOT NULL
      GROUP BY ALL) s ON s.groupid = h.groupid
