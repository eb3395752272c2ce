SELECT window_start, {kpi_columns}
FROM quick_plan
GROUP BY ALL
