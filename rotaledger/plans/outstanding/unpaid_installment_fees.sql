SELECT DISTINCT holder_id, instno, auctiondate, amount::DECIMAL(30, 6) AS amount,
       balance::DECIMAL(30, 6) AS balance, (amount - balance)::DECIMAL(30, 6) AS dividend,
       days_late, late_fee::DECIMAL(30, 2) AS late_fee
FROM (${unpaid_estimate_fees})
