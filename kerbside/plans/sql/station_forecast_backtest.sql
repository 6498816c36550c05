-- include: tickets
WITH daily AS (
  SELECT upper(police_station) AS station, date, count(*) AS y
  FROM prepared WHERE status = 'approved' AND in_box AND date IS NOT NULL AND police_station IS NOT NULL GROUP BY ALL
), train AS (
  SELECT c.cutoff, d.*, CAST(d.date - DATE '2024-01-01' AS DOUBLE) AS t, isodow(d.date) AS w
  FROM daily d JOIN (VALUES (DATE '2024-03-01'), (DATE '2024-04-01'), (DATE '2024-05-01')) c(cutoff) ON d.date < c.cutoff
), line AS (
  SELECT station, cutoff, count(*) AS n_train, regr_intercept(y, t) AS a, regr_slope(y, t) AS b
  FROM train GROUP BY ALL HAVING count(*) >= 10
), season AS (
  SELECT station, cutoff, w, avg(y - a - b * t) AS s, avg(y) AS m FROM train JOIN line USING (station, cutoff) GROUP BY ALL
), sigma AS (
  SELECT station, cutoff, stddev_samp(y - a - b * t - s) AS sigma
  FROM train JOIN line USING (station, cutoff) JOIN season USING (station, cutoff, w) GROUP BY ALL
), fallback AS (
  SELECT station, cutoff, avg(m) AS m FROM season GROUP BY ALL
), test AS (
  SELECT l.station, l.cutoff, l.n_train, d.y, g.sigma, coalesce(s.m, f.m) AS weekday_mean,
    l.a + l.b * CAST(d.date - DATE '2024-01-01' AS DOUBLE) + coalesce(s.s, 0) AS yhat
  FROM line l JOIN daily d ON d.station = l.station AND d.date >= l.cutoff AND d.date < l.cutoff + 30
  JOIN sigma g ON g.station = l.station AND g.cutoff = l.cutoff
  JOIN fallback f ON f.station = l.station AND f.cutoff = l.cutoff
  LEFT JOIN season s ON s.station = l.station AND s.cutoff = l.cutoff AND s.w = isodow(d.date)
)
SELECT station, cutoff, n_train, count(*) AS n_test, round(avg(abs(y - yhat)), 6) AS mae_trend, round(avg(abs(y - weekday_mean)), 6) AS mae_weekday,
  avg(CASE WHEN y BETWEEN yhat - 1.2816 * sigma - 1e-6 AND yhat + 1.2816 * sigma + 1e-6 THEN 1.0 ELSE 0.0 END) AS band_coverage
FROM test GROUP BY station, cutoff, n_train
