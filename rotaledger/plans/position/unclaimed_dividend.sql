WITH tickets AS (
  SELECT k.groupid, k.tktno, k.tkt_suffix, count(*) AS holder_count,
         first(h.pct ORDER BY h.id) AS pct
  FROM (${holders_as_of}) k
  JOIN (${holder_rows}) h ON h.id = k.holder_id
  WHERE k.groupid IN (SELECT id FROM chit_groups)
    AND k.tktno IS NOT NULL AND k.tkt_suffix IS NOT NULL
  GROUP BY ALL
)
SELECT t.groupid, t.tktno, t.tkt_suffix, t.holder_count, count(*) AS auction_count,
       (coalesce(sum(a.dividend), 0) * t.holder_count * t.pct)::DECIMAL(30, 6) AS unclaimed_dividend
FROM tickets t
JOIN auctions a
  ON a.groupid = t.groupid AND a.is_active = 1 AND a.auctiondate <= TIMESTAMP '2024-06-30'
ANTI JOIN (${receipts_by_cutoff}) r
  ON r.groupid = t.groupid AND r.tktno = t.tktno AND r.tkt_suffix = t.tkt_suffix
 AND a.dividend_for BETWEEN r.installfrom AND r.installto
GROUP BY t.groupid, t.tktno, t.tkt_suffix, t.holder_count, t.pct
