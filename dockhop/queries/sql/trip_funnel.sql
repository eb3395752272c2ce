SELECT pickup_at::DATE AS pickup_date, count(*) AS trips,
       count(*) FILTER (trip_id IN (SELECT trip_id FROM windowed_trips)) AS in_window,
       count(*) FILTER (trip_id IN (SELECT trip_id FROM usable_trips)) AS eligible,
       count(*) FILTER (trip_id IN (SELECT trip_id FROM candidate_tours)) AS with_tour,
       count(*) FILTER (trip_id IN (SELECT trip_id FROM candidate_trips)) AS shortlisted,
       count(*) FILTER (trip_id IN (SELECT trip_id FROM assign_greedy_variable)) AS selected
FROM read_trips
WHERE pickup_at IS NOT NULL
GROUP BY pickup_date
