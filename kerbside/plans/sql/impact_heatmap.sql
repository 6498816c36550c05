-- include: dashboard
WITH cells AS (
  SELECT grid_cell, avg(latitude) AS latitude, avg(longitude) AS longitude, sum(severity) AS severity_sum, min(dist_km) AS dist_km
  FROM d_tickets WHERE dow IS NOT NULL AND hour BETWEEN 0 AND 23 GROUP BY grid_cell
), ev AS (
  SELECT grid_cell, count(*) AS event_count FROM d_incidents WHERE hour BETWEEN 0 AND 23 GROUP BY grid_cell
), scored AS (
  SELECT c.grid_cell, c.latitude, c.longitude, c.severity_sum, coalesce(ev.event_count, 0) AS event_count, c.dist_km,
    c.severity_sum + 10 * coalesce(ev.event_count, 0) + 2.0 / (c.dist_km + 0.05) AS impact
  FROM cells c LEFT JOIN ev USING (grid_cell)
)
SELECT *, impact / max(impact) OVER () AS weight FROM scored
