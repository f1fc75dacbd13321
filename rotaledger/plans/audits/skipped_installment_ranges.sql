-- A gap ends just below the start of some receipt and begins after all those that start earlier.
WITH counted AS (
  SELECT * FROM (${covering_receipts}) WHERE receipt_date <= TIMESTAMP '2024-06-30'
)
SELECT groupid, tktno, tkt_suffix,
       (greatest(max(other.installto) FILTER (other.installfrom < r.installfrom), 0) + 1)::INTEGER
         AS gap_from,
       r.installfrom - 1 AS gap_to, max(other.installto) AS paid_through
FROM counted r
JOIN counted other USING (groupid, tktno, tkt_suffix)
WHERE r.installfrom > 1
GROUP BY groupid, tktno, tkt_suffix, r.installfrom
HAVING NOT bool_or(r.installfrom - 1 BETWEEN other.installfrom AND other.installto)
