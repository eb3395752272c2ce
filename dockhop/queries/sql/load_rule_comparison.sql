SELECT window_start::DATE AS plan_date,
       count(*) FILTER (f.selected) AS fixed_tours, sum(f.bikes)::BIGINT AS fixed_bikes,
       sum(f.gain) AS fixed_gain,
       count(*) FILTER (v.selected) AS variable_tours, sum(v.bikes)::BIGINT AS variable_bikes,
       sum(v.gain) AS variable_gain,
       count(*) FILTER (f.selected AND v.selected) AS shared_tours
FROM quick_full_load_plan f JOIN quick_plan v USING (window_start, place)
GROUP BY ALL
