-- include: grid
WITH tr AS (SELECT * FROM g_counts WHERE date < DATE '2024-03-01'),
cells AS (
  SELECT a.grid_cell, a.police_station, coalesce(sum(tr.violation_count), 0) AS cell_total, avg(tr.violation_count) AS rate
  FROM g_active a LEFT JOIN tr USING (grid_cell) GROUP BY a.grid_cell, a.police_station
),
ranked AS (
  SELECT *, dense_rank() OVER (ORDER BY cell_total DESC) AS r FROM cells
),
st AS (
  SELECT police_station, avg(daily) AS station_avg_violations FROM (
    SELECT a.police_station, tr.date, sum(tr.violation_count) AS daily FROM tr JOIN g_active a USING (grid_cell) GROUP BY ALL
  ) GROUP BY police_station
),
bins AS (SELECT time_bin, avg(violation_count) AS rate FROM tr GROUP BY time_bin),
th AS (
  SELECT greatest(coalesce(quantile_cont(CAST(violation_count AS DOUBLE), 0.75), 1.0), 1.0) AS threshold FROM tr WHERE violation_count > 0
)
SELECT grid_cell, cell_total, coalesce(rate, 0.0) AS historical_violation_rate, r / max(r) OVER () AS grid_cell_rank,
  police_station, st.station_avg_violations,
  (SELECT rate FROM bins WHERE time_bin = 0) AS time_bin_rate_0, (SELECT rate FROM bins WHERE time_bin = 1) AS time_bin_rate_1,
  (SELECT rate FROM bins WHERE time_bin = 2) AS time_bin_rate_2, (SELECT rate FROM bins WHERE time_bin = 3) AS time_bin_rate_3,
  (SELECT rate FROM bins WHERE time_bin = 4) AS time_bin_rate_4, (SELECT rate FROM bins WHERE time_bin = 5) AS time_bin_rate_5,
  (SELECT threshold FROM th) AS threshold
FROM ranked LEFT JOIN st USING (police_station)
