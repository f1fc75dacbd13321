WITH won AS (
  SELECT id, groupid, installno, coalesce(dividend, 0) AS dividend,
         coalesce(max(bid.maxaucdisc), 0) AS discount
  FROM (SELECT *, unnest(bids) AS bid FROM auctions)
  WHERE is_active = 1 AND auctiondate <= TIMESTAMP '2024-06-30' AND installno IS NOT NULL
    AND bid.is_active = 1 AND bid.is_prizedmember = 1
  GROUP BY id, groupid, installno, dividend
  QUALIFY id = max(id) OVER (PARTITION BY groupid, installno)
), pots AS (
  SELECT g.id AS group_id, count(won.id) AS auction_count,
         coalesce(sum(coalesce(amount, 0) - discount), 0)::DECIMAL(30, 2) AS prizes,
         coalesce(sum(dividend::DECIMAL(25, 2) * duration), 0)::DECIMAL(30, 2) AS dividends,
         (coalesce(sum(discount), 0) - dividends)::DECIMAL(30, 2) AS commission
  FROM chit_groups g
  LEFT JOIN won ON won.groupid = g.id
  GROUP BY g.id
), money AS (
  SELECT *,
         (SELECT coalesce(sum(credit_value), 0) FROM receipts
          WHERE groupid = group_id AND is_active = 1 AND receipt_date <= TIMESTAMP '2024-06-30'
         )::DECIMAL(30, 2) AS collected,
         (SELECT coalesce(sum(debit_value), 0) FROM payouts
          WHERE groupid = group_id AND is_active = 1 AND payout_date <= TIMESTAMP '2024-06-30'
         )::DECIMAL(30, 2) AS paid_out
  FROM pots
)
SELECT *, (prizes - paid_out)::DECIMAL(30, 2) AS prizes_owed,
       (collected - prizes - commission)::DECIMAL(30, 2) AS surplus
FROM money
