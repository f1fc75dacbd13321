WITH passbook AS (
  SELECT member_id, transaction_date::DATE AS entry_day,
         coalesce(sum(credit), 0)::DECIMAL(30, 2) AS credit,
         coalesce(sum(debit), 0)::DECIMAL(30, 2) AS debit,
         sum(sum(net)) OVER (PARTITION BY member_id ORDER BY entry_day)::DECIMAL(30, 2)
           AS closing_balance
  FROM (${active_entries})
  WHERE member_id IS NOT NULL AND transaction_date IS NOT NULL
  GROUP BY member_id, entry_day
), spells AS (
  SELECT *, count(*) FILTER (closing_balance >= 0) OVER (PARTITION BY member_id ORDER BY entry_day)
              AS spell
  FROM passbook
)
SELECT * EXCLUDE (spell),
       CASE WHEN closing_balance < 0
            THEN min(entry_day) OVER (PARTITION BY member_id, spell, closing_balance < 0) END
         AS overdrawn_since
FROM spells
