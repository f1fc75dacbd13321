WITH wins AS (
  SELECT groupid, tktno, tkt_suffix, count(*) AS won, max(maxaucdisc) AS discount
  FROM (${winning_bids})
  WHERE auction_is_active = 1
  GROUP BY ALL
), drawn AS (
  SELECT groupid, tktno, tkt_suffix, count(*) AS tranches, sum(debit_value) AS paid_out
  FROM payouts
  WHERE is_active = 1
  GROUP BY ALL
), parts AS (
  SELECT DISTINCT ON (groupid, tktno, tkt_suffix) groupid, tktno, tkt_suffix, pct
  FROM (${current_holders})
  ORDER BY id
)
SELECT groupid, tktno, tkt_suffix, coalesce(won, 0) AS win_count,
       coalesce(tranches, 0) AS payout_count,
       ((amount - discount) * pct)::DECIMAL(30, 6) AS entitled,
       coalesce(paid_out, 0)::DECIMAL(30, 2) AS paid,
       CASE WHEN won IS NULL THEN 'no_win'
            WHEN tranches IS NULL THEN 'not_paid'
            WHEN entitled IS NULL THEN 'unknown'
            WHEN abs(paid - entitled) < 1 THEN 'settled'
            ELSE if(paid > entitled, 'overpaid', 'underpaid') END AS finding
FROM (SELECT * FROM wins FULL JOIN drawn USING (groupid, tktno, tkt_suffix))
LEFT JOIN parts USING (groupid, tktno, tkt_suffix)
LEFT JOIN (SELECT id AS groupid, amount FROM chit_groups) USING (groupid)
WHERE groupid IS NOT NULL AND tktno IS NOT NULL AND tkt_suffix IS NOT NULL
