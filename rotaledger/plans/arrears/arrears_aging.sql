SELECT m.area_id,
       CASE WHEN age > 180 THEN '181+' WHEN age > 90 THEN '91-180' WHEN age > 60 THEN '61-90'
            WHEN age > 30 THEN '31-60' ELSE '0-30' END AS age_bucket,
       count(*) AS due_count, count(DISTINCT holder_id) AS holder_count,
       coalesce(sum(share), 0)::DECIMAL(30, 6) AS amount, max(age) AS oldest_days
FROM (SELECT *, date_sub('day', due_at, TIMESTAMP '2024-06-30') AS age FROM (${open_dues})) d
LEFT JOIN members m ON m.id = d.member_id
GROUP BY ALL
