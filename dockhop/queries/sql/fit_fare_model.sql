WITH points AS (
    SELECT hour(window_start)::INTEGER AS hour_of_day, fare, orig_distance
    FROM usable_trips
    WHERE orig_distance >= 0.1 AND fare > 0 AND fare <= 200
), fitted AS (
    SELECT hour_of_day, regr_intercept(fare, orig_distance) AS base_fare,
           regr_slope(fare, orig_distance) AS dollars_per_mile
    FROM points
    GROUP BY ALL
    HAVING count(*) >= 3 AND count(DISTINCT orig_distance) > 1
)
SELECT hour_of_day, count(*) AS trips, base_fare, dollars_per_mile,
       sqrt(avg(pow(fare - base_fare - dollars_per_mile * orig_distance, 2))) AS rmse
FROM points LEFT JOIN fitted USING (hour_of_day)
GROUP BY ALL
