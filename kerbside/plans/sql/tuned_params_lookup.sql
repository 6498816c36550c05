WITH req AS (
  SELECT m AS model, t AS task
  FROM (VALUES ('boost_a'), ('boost_b'), ('boost_c'), ('random_forest'), ('extra_trees')) ms(m)
  CROSS JOIN (VALUES ('regression'), ('classification')) ts(t)
), cache AS (SELECT DISTINCT ON (model, task) * FROM tuning_results)
SELECT req.model, req.task, cache.model IS NOT NULL AS cached, cache.best_params, cache.best_value, cache.n_trials_completed
FROM req LEFT JOIN cache USING (model, task)
