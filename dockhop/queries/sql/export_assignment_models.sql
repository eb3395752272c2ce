SELECT window_start, trip_id, surplus_id, deficit_id, model_row, variable,
       coalesce(factor, -6 * detour) AS coefficient,
       if(variable = 'bikes', 4, 1)::BIGINT AS variable_max,
       CASE model_row WHEN 'surplus' THEN surplus WHEN 'deficit' THEN deficit
                      WHEN 'trip' THEN 1 WHEN 'link' THEN 0 END AS row_limit
FROM shortlisted_tours, (
    VALUES ('objective', 'bikes', 2), ('objective', 'selected', NULL), ('surplus', 'bikes', 1),
           ('deficit', 'bikes', 1), ('trip', 'selected', 1), ('link', 'bikes', 1),
           ('link', 'selected', -1000)
) AS term(model_row, variable, factor)
