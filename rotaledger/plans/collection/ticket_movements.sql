-- Each current ticket of an active member and group with its gross and net roll-forward.
WITH twins AS (
  SELECT groupid, tktno, tkt_suffix, coalesce(emdue, 0) AS emdue,
         coalesce(first_value(pct) OVER (PARTITION BY groupid, tktno, tkt_suffix ORDER BY id), 0)
           AS pct
  FROM (${holder_rows})
  WHERE active_tkt = 1
), lines AS (
  SELECT t.groupid, t.tktno, t.tkt_suffix, a.installno, a.auctiondate::DATE AS held_on,
         t.emdue * t.pct AS gross, coalesce(d.dividend, 0) * t.pct AS dividend,
         coalesce((SELECT min(r.receipt_date)
                   FROM receipts r
                   WHERE r.is_active = 1 AND a.installno BETWEEN r.installfrom AND r.installto
                     AND r.groupid = t.groupid AND r.tktno = t.tktno
                     AND r.tkt_suffix = t.tkt_suffix), TIMESTAMP 'infinity') AS paid_at
  FROM twins t
  JOIN auctions a ON a.groupid = t.groupid AND a.is_active = 1
  LEFT JOIN auctions d ON d.groupid = a.groupid AND d.dividend_for = a.installno AND d.is_active = 1
), marked AS (
  SELECT *, held_on BETWEEN DATE '2024-04-01' AND DATE '2024-06-30' AS is_added,
         held_on < DATE '2024-04-01' AND paid_at >= TIMESTAMP '2024-04-01' AS is_opening,
         held_on <= DATE '2024-06-30' AND paid_at > TIMESTAMP '2024-06-30' AS is_pending
  FROM lines
), owed AS (
  SELECT groupid, tktno, tkt_suffix,
         sum(gross) FILTER (is_added) AS gross_added,
         sum(gross - dividend) FILTER (is_added) AS net_added,
         sum(gross) FILTER (is_opening) AS gross_opening,
         sum(gross - dividend) FILTER (is_opening) AS net_opening,
         sum(gross - dividend) FILTER (is_pending) AS net_pending,
         sum(dividend) FILTER (is_pending) AS dividend,
         min(installno) FILTER (is_pending) AS first_pending,
         max(installno) FILTER (is_pending) AS last_pending
  FROM marked
  GROUP BY ALL
), collected AS (
  SELECT groupid, tktno, tkt_suffix, sum(credit_value) AS paid
  FROM twins
  JOIN receipts USING (groupid, tktno, tkt_suffix)
  WHERE is_active = 1 AND receipt_date::DATE BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'
  GROUP BY ALL
)
SELECT h.id AS holder_id, h.groupid, h.tktno, h.tkt_suffix, m.id AS member_id, m.member_name,
       m.mapped_phone, m.area_id, m.fcno, g.groupno, g.duration, g.amount AS pot,
       g.emdue * h.pct AS share, first_pending, last_pending,
       coalesce(gross_added, 0) AS gross_added, coalesce(net_added, 0) AS net_added,
       coalesce(gross_opening, 0) AS gross_opening, coalesce(net_opening, 0) AS net_opening,
       coalesce(net_pending, 0) AS net_pending, coalesce(dividend, 0) AS dividend,
       coalesce(paid, 0)::DECIMAL(30, 2) AS paid
FROM (${current_holders}) h
JOIN members m ON m.id = h.memberid AND m.is_active = 1
JOIN chit_groups g ON g.id = h.groupid AND g.is_active = 1
LEFT JOIN owed USING (groupid, tktno, tkt_suffix)
LEFT JOIN collected USING (groupid, tktno, tkt_suffix)
