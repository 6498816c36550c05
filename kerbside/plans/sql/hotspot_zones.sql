-- include: grid
WITH RECURSIVE cells AS (
  SELECT grid_cell, sum(is_hotspot) AS hotspot_slots, sum(violation_count) AS n_tickets, any_value(latitude) AS latitude, any_value(longitude) AS longitude,
    CAST(round(CAST(split_part(grid_cell, '_', 1) AS DOUBLE) * 1000) AS INTEGER) AS r,
    CAST(round(CAST(split_part(grid_cell, '_', 2) AS DOUBLE) * 1000) AS INTEGER) AS c
  FROM g_lag_features GROUP BY grid_cell HAVING sum(is_hotspot) > 0
),
reach AS (
  SELECT grid_cell AS a, grid_cell AS b, r, c FROM cells
  UNION
  SELECT a, n.grid_cell, n.r, n.c FROM reach JOIN cells n ON abs(n.r - reach.r) <= 1 AND abs(n.c - reach.c) <= 1
),
zones AS (SELECT a AS grid_cell, min(b) AS zone FROM reach GROUP BY a),
bins AS (
  SELECT zone, time_bin, sum(violation_count) AS n FROM g_lag_features JOIN zones USING (grid_cell) GROUP BY ALL
),
peaks AS (SELECT zone, time_bin FROM bins QUALIFY row_number() OVER (PARTITION BY zone ORDER BY n DESC, time_bin) = 1)
SELECT zone, count(*) AS n_cells, sum(n_tickets) AS n_tickets, sum(hotspot_slots) AS hotspot_slots,
  avg(latitude) AS latitude, avg(longitude) AS longitude, any_value(time_bin) AS peak_time_bin
FROM cells JOIN zones USING (grid_cell) JOIN peaks USING (zone) GROUP BY zone
