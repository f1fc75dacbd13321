WITH tickets AS (
  SELECT t.memberid AS member_id, t.groupid, t.share, t.duration,
         least(t.duration, greatest(0, (SELECT max(r.installto)
                                        FROM (${receipts_by_cutoff}) r
                                        WHERE r.groupid = t.groupid AND r.tktno = t.tktno
                                          AND r.tkt_suffix = t.tkt_suffix))) AS settled,
         EXISTS (SELECT 1
                 FROM payouts p
                 WHERE p.is_active = 1 AND p.payout_date <= TIMESTAMP '2024-06-30'
                   AND p.groupid = t.groupid AND p.tktno = t.tktno
                   AND p.tkt_suffix = t.tkt_suffix) AS drawn
  FROM (${statement_tickets}) t
  WHERE t.is_finished = 0 AND t.duration > 0
    AND t.groupid IN (SELECT id FROM chit_groups WHERE is_active = 1)
), deposits AS (
  SELECT member_id, sum(net) AS held
  FROM (${active_entries})
  WHERE transaction_date <= TIMESTAMP '2024-06-30'
  GROUP BY ALL
)
SELECT member_id, count(*) AS holder_count, count(DISTINCT groupid) AS group_count,
       count(*) FILTER (drawn) AS drawn_count,
       coalesce(sum(share * (duration - settled)) FILTER (drawn), 0)::DECIMAL(30, 6) AS liability,
       coalesce(sum(share * settled) FILTER (NOT drawn), 0)::DECIMAL(30, 6) AS savings,
       coalesce(held, 0)::DECIMAL(30, 2) AS ledger_balance,
       (liability - savings - ledger_balance)::DECIMAL(30, 6) AS net_exposure
FROM tickets
LEFT JOIN deposits USING (member_id)
GROUP BY member_id, held
