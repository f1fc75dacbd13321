-- Unpaid estimates, once per distinct fee. Fees are worked out in whole numbers: the share in
-- millionths times the rate in percent, so that one cent is 365,000,000 of these units.
SELECT DISTINCT * EXCLUDE (units),
       sign(units) * (((2 * abs(units) + 365000000) // 730000000 + 50) // 100) AS late_fee
FROM (
  SELECT u.*, CAST(CAST(u.amount AS DECIMAL(24, 6)) * 1000000 AS HUGEINT) * u.days_late
              * if(u.instno > p.installment_no, 24, 12) AS units
  FROM (${unpaid_estimates}) u
  LEFT JOIN (SELECT * FROM payouts WHERE is_active = 1) p USING (groupid, tktno, tkt_suffix)
)
