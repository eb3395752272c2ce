SELECT *, unnest(['trip', 'surplus', 'deficit']) AS role,
       unnest([trip_id, surplus_id, deficit_id]) AS resource_id
FROM shortlisted_tours
