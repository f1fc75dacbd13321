SELECT groupid, tktno, count(*) FILTER (is_current) AS current_count,
       coalesce(sum(tkt_percentage) FILTER (is_current), 0)::DECIMAL(30, 2) AS total_percentage,
       CASE WHEN current_count = 0 THEN 'vacant'
            WHEN count(DISTINCT [tkt_suffix]) FILTER (is_current) < current_count THEN 'doubled'
            WHEN total_percentage <> 100 THEN 'bad_total'
            WHEN count(*) FILTER (active_tkt = 1) > current_count THEN 'ghost' END AS finding
FROM (SELECT *, is_active = 1 AND active_tkt = 1 AS is_current FROM holders)
WHERE groupid IS NOT NULL AND tktno IS NOT NULL
GROUP BY groupid, tktno
HAVING finding IS NOT NULL
