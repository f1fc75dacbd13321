-- A run starts at a number whose predecessor is not covered, and ends at the next such end.
WITH ranges AS (
  SELECT groupid, tktno, tkt_suffix, installfrom::BIGINT AS low, installto::BIGINT AS high
  FROM (${covering_receipts})
  WHERE installfrom >= 1
), starts AS (
  SELECT groupid, tktno, tkt_suffix, r.low
  FROM ranges r JOIN ranges other USING (groupid, tktno, tkt_suffix)
  GROUP BY ALL
  HAVING NOT bool_or(r.low - 1 BETWEEN other.low AND other.high)
), ends AS (
  SELECT groupid, tktno, tkt_suffix, r.high
  FROM ranges r JOIN ranges other USING (groupid, tktno, tkt_suffix)
  GROUP BY ALL
  HAVING NOT bool_or(r.high + 1 BETWEEN other.low AND other.high)
)
SELECT groupid, tktno, tkt_suffix, sum(high - low + 1)::BIGINT AS covered_count,
       count(*) AS range_count, max(high)::INTEGER AS paid_through,
       coalesce(max(high) FILTER (low = 1), 0)::INTEGER AS unbroken_through
FROM (SELECT groupid, tktno, tkt_suffix, low, min(high) AS high
      FROM starts JOIN ends USING (groupid, tktno, tkt_suffix)
      WHERE high >= low
      GROUP BY ALL)
GROUP BY ALL
