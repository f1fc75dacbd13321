WITH paid_in AS (
  SELECT groupid, tktno, tkt_suffix, max(installto) AS paid_through,
         sum(credit_value)::DECIMAL(30, 2) AS val
  FROM (${receipts_by_cutoff})
  GROUP BY ALL
), paid_out AS (
  SELECT groupid, tktno, tkt_suffix, sum(debit_value)::DECIMAL(30, 2) AS debit_value
  FROM payouts
  WHERE is_active = 1 AND payout_date <= TIMESTAMP '2024-06-30'
  GROUP BY ALL
), wins AS (
  SELECT * FROM (${winning_bids}) WHERE auctiondate <= TIMESTAMP '2024-06-30'
)
SELECT DISTINCT holder_id, paid_through, val, debit_value,
       (dividend_to_date * pct)::DECIMAL(30, 6) AS divi,
       (paid_through + divi)::DECIMAL(30, 6) AS credit_v,
       if(debit_value IS NULL, coalesce(maxaucdisc, 0), (duration::BIGINT - paid_through) * share)
         ::DECIMAL(30, 6) AS debit,
       if(debit_value IS NULL, paid_through * share, 0)::DECIMAL(30, 6) AS credit,
       (coalesce(val, 0) + divi - coalesce(paid_through, 0) * share)::DECIMAL(30, 6) AS dividend
FROM (${statement_tickets}) t
JOIN (${group_auction_progress}) p ON p.group_id = t.groupid
LEFT JOIN paid_in USING (groupid, tktno, tkt_suffix)
LEFT JOIN paid_out USING (groupid, tktno, tkt_suffix)
LEFT JOIN wins USING (groupid, tktno, tkt_suffix)
