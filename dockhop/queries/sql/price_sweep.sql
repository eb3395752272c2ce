WITH offered AS (
    SELECT *, scenario_id AS variant, 1 AS least_load
    FROM shortlisted_tours JOIN price_scenarios ON isfinite(price) AND isfinite(vot)
)
SELECT scenario_id, count(*) FILTER (selected) AS selected_tours,
       coalesce(sum(bikes), 0)::BIGINT AS delivered_bikes,
       coalesce(sum(detour) FILTER (selected), 0) AS extra_miles,
       coalesce(sum(walked.price * bikes), 0) AS bike_revenue, coalesce(sum(gain), 0) AS gain
FROM price_scenarios LEFT JOIN ({greedy_walk}) walked USING (scenario_id)
GROUP BY scenario_id
