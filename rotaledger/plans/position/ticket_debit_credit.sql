WITH progress AS (
  SELECT *, if(paid_through > auctioned_through, auctioned_through, paid_through)::BIGINT AS settled
  FROM (${holder_progress})
), discounts AS (
  SELECT groupid, tktno, tkt_suffix, max(maxaucdisc) AS discount
  FROM (${winning_bids})
  WHERE auctiondate <= TIMESTAMP '2024-06-30'
  GROUP BY ALL
)
SELECT holder_id, groupid, paid_through, auctioned_through, payout,
       (CASE WHEN payout IS NOT NULL THEN share * (duration - settled)
             WHEN active_tkt = 1 THEN discount END)::DECIMAL(30, 6) AS debit,
       if(payout IS NULL, share * settled, 0)::DECIMAL(30, 6) AS credit
FROM progress
LEFT JOIN discounts USING (groupid, tktno, tkt_suffix)
LEFT JOIN (${prize_payouts}) USING (groupid, tktno, tkt_suffix)
