-- include: dashboard
WITH n AS (SELECT count(*) AS n_tickets FROM d_tickets WHERE dow IS NOT NULL),
p AS (SELECT CAST(range AS INTEGER) AS target_pct FROM range(5, 55, 5)),
r AS (SELECT target_pct, n_tickets, floor(n_tickets * (target_pct / 100.0)) AS reduced, floor(n_tickets * 1.0) AS full_reduced FROM n, p)
SELECT target_pct, n_tickets, CAST(reduced AS BIGINT) AS reduced,
  reduced * 10 * 5 / 60 AS hours_saved,
  reduced * 10 * 5 / 60 * 0.5 AS fuel_litres,
  reduced * 10 * 5 / 60 * 0.5 * 100 AS money_saved_total,
  reduced * 10 * 5 / 60 * 0.5 * 2.3 AS co2_kg,
  full_reduced * 10 * 5 / 60 * 0.5 * 100 AS money_at_full
FROM r
