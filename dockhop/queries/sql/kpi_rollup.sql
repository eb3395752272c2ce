SELECT CASE grouping(month, day) WHEN 0 THEN 'day' WHEN 1 THEN 'month' ELSE 'all' END AS level,
       coalesce(day, month, 'all') AS period, count(DISTINCT window_start) AS windows,
       {kpi_columns}
FROM (SELECT *, strftime(window_start, '%Y-%m') AS month, strftime(window_start, '%Y-%m-%d') AS day
      FROM quick_plan)
GROUP BY ROLLUP (month, day)
