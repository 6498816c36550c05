-- include: tickets
SELECT upper(police_station) AS station, date, count(*) AS y
FROM prepared WHERE status = 'approved' AND in_box AND date IS NOT NULL AND police_station IS NOT NULL
GROUP BY ALL
