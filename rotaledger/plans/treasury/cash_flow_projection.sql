WITH kept AS (
  SELECT DISTINCT ON (groupid, instno) *
  FROM estimates
  WHERE COLUMNS(*) IS NOT NULL
  ORDER BY auctiondate DESC, dueamount
), pairs AS (
  SELECT g.branchid, date_trunc('month', e.auctiondate)::DATE AS month_start,
         coalesce(e.dueamount * h.pct, 0) AS worth,
         EXISTS (SELECT 1
                 FROM (${receipts_by_cutoff}) r
                 WHERE r.groupid = h.groupid AND r.tktno = h.tktno AND r.tkt_suffix = h.tkt_suffix
                   AND e.instno BETWEEN r.installfrom AND r.installto) AS is_paid
  FROM (${current_holders}) h
  JOIN chit_groups g ON g.id = h.groupid AND g.is_active = 1 AND g.is_finished = 0
  JOIN kept e ON e.groupid = h.groupid AND e.auctiondate > DATE '2024-06-30'
)
SELECT branchid, month_start, count(*) AS installment_count, sum(worth)::DECIMAL(30, 6) AS planned,
       sum(if(is_paid, worth, 0))::DECIMAL(30, 6) AS prepaid,
       sum(if(is_paid, 0, worth))::DECIMAL(30, 6) AS expected
FROM pairs
GROUP BY ALL
