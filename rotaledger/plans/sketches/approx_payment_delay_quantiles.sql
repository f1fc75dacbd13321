SELECT branchid, quarter_start, len(delays) AS paid_count,
       delays[(paid_count * 50 + 99) // 100] AS p50,
       delays[(paid_count * 90 + 99) // 100] AS p90,
       delays[(paid_count * 99 + 99) // 100] AS p99
FROM (SELECT branchid, date_trunc('quarter', due_at)::DATE AS quarter_start,
             list_sort(list(date_sub('day', due_at, paid_at))) AS delays
      FROM (${dues})
      WHERE paid_at IS NOT NULL
      GROUP BY ALL)
