SELECT w.auction_id, tktno, tkt_suffix, p.payout_date, p.debit_value::DECIMAL(30, 2) AS debit_value,
       date_sub('day', w.auctiondate, p.payout_date) AS wait_days
FROM (${winning_tickets}) w
JOIN payouts p USING (groupid, tktno, tkt_suffix)
WHERE p.is_active = 1 AND p.payout_date BETWEEN w.auctiondate AND w.auctiondate + INTERVAL 1080 HOUR
