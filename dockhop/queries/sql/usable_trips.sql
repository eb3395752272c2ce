SELECT *
FROM windowed_trips SEMI JOIN filter_trips USING (trip_id) JOIN trip_distances USING (trip_id)
