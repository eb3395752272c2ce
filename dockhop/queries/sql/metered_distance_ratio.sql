SELECT hour(window_start)::INTEGER AS hour_of_day, count(*) AS trips,
       sum(metered_miles) / sum(orig_distance) AS overall_ratio,
       median(metered_miles / orig_distance) AS median_ratio
FROM usable_trips
WHERE orig_distance >= 0.1 AND metered_miles > 0 AND metered_miles <= 100
GROUP BY ALL
