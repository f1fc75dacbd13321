WITH seen_now AS (${receipts_by_cutoff}),
seen_then AS (
  SELECT * FROM seen_now WHERE entered_at IS NULL OR entered_at <= TIMESTAMP '2024-06-30'
), open_then AS (
  SELECT d.groupid
  FROM (${dues}) d
  ANTI JOIN seen_then r
    ON r.groupid = d.groupid AND r.tktno = d.tktno AND r.tkt_suffix = d.tkt_suffix
   AND d.installno BETWEEN r.installfrom AND r.installto
  WHERE d.due_at <= TIMESTAMP '2024-06-30'
)
SELECT g.groupid, g.late_receipts,
       (SELECT coalesce(sum(credit_value), 0) FROM seen_then r WHERE r.groupid = g.groupid)
         ::DECIMAL(30, 2) AS received_then,
       (SELECT coalesce(sum(credit_value), 0) FROM seen_now r WHERE r.groupid = g.groupid)
         ::DECIMAL(30, 2) AS received_now,
       (SELECT count(*) FROM open_then d WHERE d.groupid = g.groupid) AS open_then,
       (SELECT count(*) FROM (${open_dues}) d WHERE d.groupid = g.groupid) AS open_now
FROM (SELECT groupid, count(*) AS late_receipts
      FROM seen_now
      WHERE entered_at > TIMESTAMP '2024-06-30' AND groupid IN (SELECT id FROM chit_groups)
      GROUP BY ALL) g
