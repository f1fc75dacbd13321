-- Interest is worked out in whole numbers: the pot's part in millionths times the yearly
-- percentage in hundredths, so that one cent is 36,500,000,000 of these units per installment.
WITH lines AS (
  SELECT h.groupid, h.memberid, h.tktno, h.tkt_suffix,
         CAST((g.amount * h.pct)::DECIMAL(24, 6) * 1000000 AS HUGEINT) AS principal,
         nullif(g.duration, 0)::HUGEINT * 36500000000 AS cent,
         coalesce(w.auction_is_active = 1 AND w.installno IS NOT NULL
                  AND (r.id IS NULL OR r.installto > w.installno), false) AS prized,
         CAST(100 * coalesce(if(prized, h.pm_late_fee_perc, h.npm_late_fee_perc), 0) AS HUGEINT)
           AS rate,
         date_sub('day', a.auctiondate, coalesce(r.receipt_date, TIMESTAMP '2024-06-30')) AS late,
         if(prized OR r.receipt_date IS NOT NULL, late,
            date_sub('day', a.auctiondate, TIMESTAMP '2024-07-31')) AS charged,
         if(late < 0, 0, principal * rate * charged) AS units
  FROM (${current_holders}) h
  JOIN chit_groups g ON g.id = h.groupid
  JOIN auctions a
    ON a.groupid = h.groupid AND a.is_active = 1 AND a.auctiondate <= TIMESTAMP '2024-06-30'
  LEFT JOIN receipts r
    ON r.is_active = 1 AND a.installno BETWEEN r.installfrom AND r.installto
   AND r.groupid = h.groupid AND r.tktno = h.tktno AND r.tkt_suffix = h.tkt_suffix
  LEFT JOIN (${winning_bids}) w
    ON w.groupid = h.groupid AND w.tktno = h.tktno AND w.tkt_suffix = h.tkt_suffix
)
SELECT groupid, memberid, tktno, tkt_suffix, sum(greatest(late, 0))::BIGINT AS total_late_days,
       (coalesce(sum(sign(units) * sign(cent) * ((2 * abs(units) + abs(cent)) // (2 * abs(cent)))),
                 0)::DECIMAL(28, 0) * 0.01)::DECIMAL(30, 2) AS total_interest
FROM lines
GROUP BY ALL
