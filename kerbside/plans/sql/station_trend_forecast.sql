-- include: tickets
WITH daily AS (
  SELECT upper(police_station) AS station, date, count(*) AS y
  FROM prepared WHERE status = 'approved' AND in_box AND date IS NOT NULL AND police_station IS NOT NULL GROUP BY ALL
), span AS (
  SELECT station, min(date) AS first_date, max(date) AS last_date FROM daily GROUP BY station HAVING count(*) >= 10
), d AS (
  SELECT daily.*, span.first_date, span.last_date, CAST(date - first_date AS DOUBLE) AS t, isodow(date) - 1 AS w
  FROM daily JOIN span USING (station)
), line AS (
  SELECT station, regr_intercept(y, t) AS a, regr_slope(y, t) AS b FROM d GROUP BY station
), season AS (
  SELECT d.station, d.w, avg(d.y - (line.a + line.b * d.t)) AS s FROM d JOIN line USING (station) GROUP BY ALL
), fitted AS (
  SELECT d.station, d.date AS ds, d.y, d.t, d.w, line.a + line.b * d.t + coalesce(season.s, 0) AS yhat
  FROM d JOIN line USING (station) LEFT JOIN season ON season.station = d.station AND season.w = d.w
), sigma AS (
  SELECT station, stddev_samp(y - yhat) AS sigma FROM fitted GROUP BY station
), future AS (
  SELECT span.station, CAST(span.last_date + CAST(k AS INTEGER) AS DATE) AS ds, CAST(NULL AS BIGINT) AS y,
    CAST(span.last_date + CAST(k AS INTEGER) - span.first_date AS DOUBLE) AS t
  FROM span CROSS JOIN range(1, 31) r(k)
), future_fitted AS (
  SELECT f.station, f.ds, f.y, line.a + line.b * f.t + coalesce(season.s, 0) AS yhat
  FROM future f JOIN line USING (station) LEFT JOIN season ON season.station = f.station AND season.w = isodow(f.ds) - 1
), all_rows AS (
  SELECT station, ds, y, yhat, false AS is_future FROM fitted
  UNION ALL SELECT station, ds, y, yhat, true FROM future_fitted
)
SELECT a.station, a.ds, a.y, a.yhat, a.yhat - 1.2816 * s.sigma AS yhat_lower, a.yhat + 1.2816 * s.sigma AS yhat_upper, a.is_future
FROM all_rows a JOIN sigma s USING (station)
