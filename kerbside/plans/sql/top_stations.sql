-- include: dashboard
SELECT CAST(row_number() OVER (ORDER BY n_tickets DESC, CAST(police_station AS BLOB)) AS INTEGER) AS rank, police_station, n_tickets
FROM (SELECT police_station, count(*) AS n_tickets FROM d_tickets
      WHERE dow IS NOT NULL AND hour BETWEEN 0 AND 23 AND police_station IS NOT NULL GROUP BY police_station)
ORDER BY n_tickets DESC, CAST(police_station AS BLOB) LIMIT 5
