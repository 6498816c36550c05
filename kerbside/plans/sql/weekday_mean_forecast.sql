-- include: dashboard
WITH daily AS (
  SELECT police_station, date, count(*) AS n FROM d_tickets WHERE date IS NOT NULL AND police_station IS NOT NULL GROUP BY ALL
), wk AS (
  SELECT police_station, isodow(date) - 1 AS w, avg(n) AS m FROM daily GROUP BY ALL
), st AS (
  SELECT police_station, max(date) AS last FROM daily GROUP BY ALL
), fb AS (
  SELECT police_station, avg(m) AS fallback FROM wk GROUP BY ALL
), days AS (
  SELECT st.police_station, CAST(st.last + CAST(k AS INTEGER) AS DATE) AS ds FROM st CROSS JOIN range(1, 31) r(k)
)
SELECT d.police_station, d.ds, coalesce(wk.m, fb.fallback) AS yhat
FROM days d JOIN fb USING (police_station)
LEFT JOIN wk ON wk.police_station = d.police_station AND wk.w = isodow(d.ds) - 1
