SELECT station_id, observed_at::DATE AS flow_date, count(*) AS steps,
       sum(greatest(change, 0))::BIGINT AS arrivals,
       sum(greatest(-change, 0))::BIGINT AS departures,
       sum(change)::BIGINT AS net_flow
FROM (SELECT *, bikes - lag(bikes) OVER by_time AS change
      FROM dedupe_readings
      WHERE contains(state, 'Active') AND bikes >= 0
      WINDOW by_time AS (PARTITION BY station_id ORDER BY observed_at)
      QUALIFY observed_at <= lag(observed_at) OVER by_time + INTERVAL 1 HOUR)
GROUP BY ALL
