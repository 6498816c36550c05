-- include: dashboard
WITH chosen AS (
  SELECT v AS vehicle_type, d AS dow, h AS hour, t.grid_cell, t.severity, t.police_station
  FROM d_rows t, unnest(['ALL', nullif(t.vehicle_type, 'ALL')]) AS a(v), unnest([-1, t.dow]) AS b(d), unnest([-1, t.hour]) AS c(h)
  WHERE t.dow IS NOT NULL AND v IS NOT NULL
),
stations AS (
  SELECT vehicle_type, dow, hour, police_station, count(*) AS n FROM chosen WHERE police_station IS NOT NULL
  GROUP BY vehicle_type, dow, hour, police_station
  QUALIFY row_number() OVER (PARTITION BY vehicle_type, dow, hour ORDER BY count(*) DESC, police_station) = 1
)
SELECT vehicle_type, dow, hour, count(*) AS n_tickets, count(DISTINCT grid_cell) AS n_cells, sum(severity) AS severity_sum,
  any_value(s.police_station) AS top_station, coalesce(any_value(s.n), 0) AS top_station_tickets
FROM chosen LEFT JOIN stations s USING (vehicle_type, dow, hour) GROUP BY ALL
