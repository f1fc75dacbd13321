SELECT a.areaname AS area_name, a.id AS area_id,
       coalesce(sum(added), 0)::DECIMAL(30, 6) AS added,
       coalesce(sum(prev_bal), 0)::DECIMAL(30, 6) AS prev_bal,
       coalesce(sum(paid), 0)::DECIMAL(30, 2) AS paid,
       coalesce(sum(balance), 0)::DECIMAL(30, 6) AS balance,
       coalesce(sum(dividend), 0)::DECIMAL(30, 6) AS dividend,
       coalesce(sum(running_bal), 0)::DECIMAL(30, 2) AS running_bal,
       coalesce(sum(running_bal_value), 0)::DECIMAL(30, 2) AS running_bal_value,
       a.branch_name AS office_branch_name
FROM areas a
LEFT JOIN (${closing_balance}) t ON t.area_id = a.id
WHERE a.is_active = 1
GROUP BY a.id, a.areaname, a.branch_name
