-- All groups with the number that starts their label.
SELECT *,
       CASE WHEN groupno IS NOT NULL
            THEN coalesce(TRY_CAST(ltrim(regexp_extract(groupno, '^ *([0-9]*)', 1), '0')
                                   AS DECIMAL(20, 0)), 0) END AS sort_number
FROM chit_groups
