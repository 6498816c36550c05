WITH req AS (
  SELECT CAST(row_number() OVER (ORDER BY vi, mi) AS INTEGER) AS run_order, v AS variant, m AS model
  FROM (VALUES ('base', 1), ('enhanced', 2)) vs(v, vi)
  CROSS JOIN (VALUES ('boost_a', 1), ('boost_b', 2), ('boost_c', 3), ('random_forest', 4), ('extra_trees', 5), ('neural_net', 6), ('stacked', 7)) ms(m, mi)
), done AS (
  SELECT run_key FROM run_checkpoints
  QUALIFY row_number() OVER (PARTITION BY run_key ORDER BY completed_at DESC) = 1
    AND reg_artifact IS NOT NULL AND cls_artifact IS NOT NULL
)
SELECT run_order, variant, model FROM req WHERE variant || '_' || model NOT IN (SELECT run_key FROM done)
