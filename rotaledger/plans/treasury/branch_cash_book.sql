WITH movements AS (
  SELECT groupid, receipt_date::DATE AS booked, 'in' AS kind, credit_value AS amount
  FROM receipts WHERE is_active = 1
  UNION ALL
  SELECT groupid, fee.fee_date, 'fee', fee.amount
  FROM (SELECT groupid, unnest(late_fees) AS fee FROM holders)
  UNION ALL
  SELECT groupid, payout_date::DATE, 'out', debit_value FROM payouts WHERE is_active = 1
), daily AS (
  SELECT g.branchid, m.booked, m.kind, coalesce(sum(m.amount), 0) AS amount
  FROM movements m
  JOIN chit_groups g ON g.id = m.groupid
  GROUP BY ALL
), calendar AS (
  SELECT branchid, DATE '2024-01-01' + unnest(range(366))::INTEGER AS book_day
  FROM (SELECT DISTINCT branchid FROM chit_groups WHERE branchid IS NOT NULL)
)
SELECT c.branchid, c.book_day,
       sum(if(booked = book_day AND kind = 'in', amount, 0))::DECIMAL(30, 2) AS received,
       sum(if(booked = book_day AND kind = 'fee', amount, 0))::DECIMAL(30, 2) AS late_fees,
       sum(if(booked = book_day AND kind = 'out', amount, 0))::DECIMAL(30, 2) AS paid_out,
       coalesce(sum(if(kind = 'out', -amount, amount)), 0)::DECIMAL(30, 2) AS closing_cash
FROM calendar c
LEFT JOIN daily d ON d.branchid = c.branchid AND d.booked <= c.book_day
GROUP BY c.branchid, c.book_day
