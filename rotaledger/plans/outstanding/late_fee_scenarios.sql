-- Rates are in percent and shares in millionths, so that one cent is 365,000,000 units.
WITH scenarios (scenario_no, cutoff, everyone, prized, regular) AS (
  VALUES (1, DATE '2024-06-30', true, 24, 12), (2, DATE '2024-06-30', false, 24, 12),
         (3, DATE '2024-06-30', true, 18, 18), (4, DATE '2024-09-30', true, 30, 10)
), pairs AS (
  SELECT s.*, g.branchid, h.id AS holder_id, h.tktno, h.tkt_suffix, e.*,
         CAST((g.emdue * h.pct)::DECIMAL(24, 6) * 1000000 AS HUGEINT) * (s.cutoff - e.auctiondate)
           * if(s.everyone OR h.late_interest_option = 'Y', 1, 0) AS share_days
  FROM (${current_holders}) h
  JOIN chit_groups g ON g.id = h.groupid AND g.is_finished = 0
  JOIN (SELECT DISTINCT * FROM estimates) e ON e.groupid = h.groupid
  JOIN scenarios s ON e.auctiondate <= s.cutoff
  ANTI JOIN receipts r
    ON r.is_active = 1 AND r.receipt_date <= s.cutoff
   AND r.groupid = h.groupid AND r.tktno = h.tktno AND r.tkt_suffix = h.tkt_suffix
   AND e.instno BETWEEN r.installfrom AND r.installto
  WHERE h.memberid IN (SELECT id FROM members)
), charged AS (
  SELECT scenario_no, branchid,
         sum(DISTINCT sign(units) * (((2 * abs(units) + 365000000) // 730000000 + 50) // 100))
           AS fees
  FROM (SELECT pairs.*, share_days * if(instno > p.installment_no, prized, regular) AS units
        FROM pairs
        LEFT JOIN (SELECT * FROM payouts WHERE is_active = 1) p USING (groupid, tktno, tkt_suffix))
  GROUP BY scenario_no, branchid, holder_id, instno, auctiondate, dueamount
)
SELECT scenario_no, branchid, count(*) AS pair_count,
       coalesce(sum(fees), 0)::DECIMAL(30, 2) AS late_fee_total
FROM charged
GROUP BY ALL
