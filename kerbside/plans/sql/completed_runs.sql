SELECT run_key, variant, model, completed_at, metrics_json, reg_artifact IS NOT NULL AND cls_artifact IS NOT NULL AS complete
FROM run_checkpoints QUALIFY row_number() OVER (PARTITION BY run_key ORDER BY completed_at DESC) = 1
