SELECT groupid, tktno, tkt_suffix, w.auction_id, p.payout_date,
       p.debit_value::DECIMAL(30, 2) AS payout
FROM payouts p
JOIN (${winning_bids}) w USING (groupid, tktno, tkt_suffix)
WHERE p.is_active = 1
  AND p.payout_date <= TIMESTAMP '2024-06-30' AND w.auctiondate <= TIMESTAMP '2024-06-30'
