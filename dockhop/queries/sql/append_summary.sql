SELECT * FROM window_coverage JOIN window_kpis USING (window_start)
