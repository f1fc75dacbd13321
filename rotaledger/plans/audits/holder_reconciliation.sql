-- Each holder that either area report takes, with the steps from one balance to the other.
WITH lines AS (
  SELECT DISTINCT * REPLACE (if(late_interest_option = 'Y', late_fee, 0) AS late_fee)
  FROM (${unpaid_estimate_fees})
), outstanding AS (
  SELECT holder_id, t.area_id, coalesce(sum(l.balance), 0)::DECIMAL(30, 6) AS planned
  FROM (${ticket_arrears}) t
  LEFT JOIN lines l USING (holder_id)
  GROUP BY ALL
), collection AS (
  SELECT holder_id, area_id, pending_due, added + prev_bal - paid AS rolled, balance AS closing
  FROM (${closing_balance})
), either AS (
  SELECT * REPLACE (coalesce(planned, 0) AS planned, coalesce(closing, 0) AS closing),
         planned IS NOT NULL AND closing IS NOT NULL AS in_both
  FROM outstanding
  FULL JOIN collection USING (holder_id, area_id)
)
SELECT holder_id, area_id, planned::DECIMAL(30, 6) AS outstanding_balance,
       if(in_both, 0, closing - planned)::DECIMAL(30, 6) AS roster_effect,
       if(in_both, pending_due - planned, 0)::DECIMAL(30, 6) AS dues_effect,
       if(in_both, rolled - pending_due, 0)::DECIMAL(30, 6) AS cash_effect,
       if(in_both, closing - rolled, 0)::DECIMAL(30, 6) AS floor_effect,
       closing::DECIMAL(30, 6) AS collection_balance
FROM either
WHERE area_id IN (SELECT id FROM areas WHERE is_active = 1)
