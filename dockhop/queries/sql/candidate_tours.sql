SELECT * EXCLUDE (fare, passengers, surplus, deficit, place) FROM ordered_tours
