WITH counted AS (
  SELECT *, coalesce(len([a FOR a IN agreements IF a.is_active = 1 AND a.id > 0]), 0)::INTEGER
              AS agreement_count
  FROM (${group_sort_numbers})
)
SELECT id AS group_id, groupno AS group_no, branch_name AS office_branch_name, agreement_count,
       sort_number,
       row_number() OVER (ORDER BY sort_number NULLS FIRST, groupno NULLS FIRST, id) AS row_no,
       (row_no + 49) // 50 AS page_no
FROM counted
WHERE group_registered_or_not = 0 OR (group_registered_or_not = 1 AND agreement_count > 0)
