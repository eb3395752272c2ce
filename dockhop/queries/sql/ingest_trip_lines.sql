WITH cut AS (
    SELECT *, [trim(piece, ' ' || chr(13)) FOR piece IN string_split(line_text, ',')] AS field
    FROM trip_lines
), checked AS (
    SELECT *,
           CASE WHEN line_text IS NULL OR field = [''] THEN 'blank'
                WHEN lower(field[1]) = 'pickup_datetime' AND strlen(field[1]) = 15 THEN 'header'
                WHEN len(field) <> 9 THEN 'field_count'
                WHEN list_bool_and([
                         x = '' OR x IS NOT DISTINCT FROM try_cast(x AS TIMESTAMP_S)::VARCHAR
                         FOR x IN field[1:2]])
                     AND regexp_full_match(field[3], '[0-9]*') AND len(field[3]) <= 9
                     AND list_bool_and([
                         regexp_full_match(x, '(-?[0-9]+([.][0-9]+)?)?') FOR x IN field[4:9]])
                     THEN 'ok'
                ELSE 'bad_value' END AS verdict
    FROM cut
)
SELECT line_id, verdict,
       if(verdict = 'ok', try_cast(field[1] AS TIMESTAMP), NULL) AS pickup_datetime,
       if(verdict = 'ok', try_cast(field[2] AS TIMESTAMP), NULL) AS dropoff_datetime,
       if(verdict = 'ok', try_cast(field[3] AS INTEGER), NULL) AS passenger_count,
       if(verdict = 'ok', try_cast(field[4] AS DOUBLE), NULL) AS trip_distance,
       if(verdict = 'ok', try_cast(field[5] AS DOUBLE), NULL) AS fare_amount,
       if(verdict = 'ok', try_cast(field[6] AS DOUBLE), NULL) AS pickup_longitude,
       if(verdict = 'ok', try_cast(field[7] AS DOUBLE), NULL) AS pickup_latitude,
       if(verdict = 'ok', try_cast(field[8] AS DOUBLE), NULL) AS dropoff_longitude,
       if(verdict = 'ok', try_cast(field[9] AS DOUBLE), NULL) AS dropoff_latitude
FROM checked
