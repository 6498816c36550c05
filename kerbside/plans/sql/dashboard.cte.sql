-- include: tickets
-- include: incidents
d_rows AS (
  SELECT id, latitude, longitude, created_utc, date, hour, dow, time_bin, grid_cell,
    dashboard_severity AS severity, police_station, vehicle_type, junction_name
  FROM tickets_all
  WHERE validation_status = 'approved' AND latitude IS NOT NULL AND longitude IS NOT NULL
),
d_cells AS (SELECT grid_cell, avg(latitude) AS latitude, avg(longitude) AS longitude FROM d_rows GROUP BY grid_cell),
d_junctions AS (
  SELECT junction_name, avg(latitude) AS latitude, avg(longitude) AS longitude
  FROM d_rows WHERE junction_name IS NOT NULL GROUP BY junction_name
),
d_dist AS (
  SELECT c.grid_cell, coalesce(min(2 * 6367 * asin(sqrt(pow(sin(radians(j.latitude - c.latitude) / 2), 2)
      + cos(radians(c.latitude)) * cos(radians(j.latitude)) * pow(sin(radians(j.longitude - c.longitude) / 2), 2)))), 999.0) AS dist_km
  FROM d_cells c LEFT JOIN d_junctions j ON true GROUP BY c.grid_cell
),
d_tickets AS (
  SELECT r.id, r.latitude, r.longitude, r.created_utc, r.date, r.hour, r.dow, r.time_bin, r.grid_cell, r.severity,
    r.police_station, r.vehicle_type, d.dist_km
  FROM d_rows r JOIN d_dist d USING (grid_cell)
),
d_incidents AS (
  SELECT id, latitude, longitude, start_utc, date, hour, time_bin, grid_cell, event_cause AS cause FROM i_scan
),
d_hotspots AS (
  SELECT * FROM (
    SELECT c.*, coalesce(e.event_count, 0) AS event_count,
      c.severity_sum + 10 * coalesce(e.event_count, 0) + 2.0 / (c.dist_km + 0.05) AS impact
    FROM (SELECT police_station, time_bin, grid_cell, avg(latitude) AS latitude, avg(longitude) AS longitude,
            count(*) AS n_tickets, sum(severity) AS severity_sum, min(dist_km) AS dist_km
          FROM d_tickets WHERE police_station IS NOT NULL AND time_bin IS NOT NULL GROUP BY ALL) c
    LEFT JOIN (SELECT grid_cell, time_bin, count(*) AS event_count FROM d_incidents WHERE time_bin IS NOT NULL GROUP BY ALL) e
      USING (grid_cell, time_bin)
  )
),
d_top5 AS (
  SELECT police_station, time_bin, CAST(rank AS INTEGER) AS rank, grid_cell, latitude, longitude, n_tickets, severity_sum,
    event_count, dist_km, impact
  FROM (SELECT *, row_number() OVER (PARTITION BY police_station, time_bin ORDER BY impact DESC, grid_cell) AS rank FROM d_hotspots)
  WHERE rank <= 5
),
