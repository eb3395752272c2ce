SELECT isodow(window_start)::INTEGER AS weekday, hour(window_start)::INTEGER AS hour_of_day,
       count(*) AS windows, avg(bikes) AS mean_bikes, median(bikes) AS median_bikes,
       max(bikes) AS max_bikes, avg(gain) AS mean_gain
FROM (SELECT window_start, sum(bikes)::BIGINT AS bikes, sum(gain) AS gain
      FROM quick_plan
      GROUP BY ALL)
GROUP BY ALL
