WITH readings AS (SELECT * FROM active_readings)
{targets_of_readings}
