WITH planned AS (
  SELECT groupid, instno AS installno, min(auctiondate) AS planned_date,
         min(dueamount)::DECIMAL(30, 2) AS planned_due
  FROM estimates
  WHERE instno IS NOT NULL AND groupid IN (SELECT id FROM chit_groups)
  GROUP BY ALL
)
SELECT groupid, installno, planned_date, held_at::DATE AS actual_date,
       (actual_date - planned_date)::INTEGER AS slip_days, planned_due,
       net_cost::DECIMAL(30, 2) AS actual_due,
       (net_cost - planned_due)::DECIMAL(30, 2) AS due_variance,
       sum(coalesce(net_cost - planned_due, 0)) OVER (PARTITION BY groupid ORDER BY installno)
         ::DECIMAL(30, 2) AS cumulative_variance
FROM planned
FULL JOIN (${installment_costs}) USING (groupid, installno)
