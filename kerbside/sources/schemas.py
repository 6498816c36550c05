"""Declared schemas of the raw tables, so scans never infer types."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

VIOLATIONS = StructType(
    [
        StructField("id", LongType(), False),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("created_datetime", StringType()),
        StructField("updated_datetime", StringType(), False),
        StructField("validation_status", StringType()),
        StructField("violation_type", StringType()),
        StructField("police_station", StringType()),
        StructField("junction_name", StringType()),
        StructField("vehicle_type", StringType()),
        StructField("remarks", StringType()),
    ]
)

INCIDENTS = StructType(
    [
        StructField("id", LongType(), False),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("start_datetime", StringType()),
        StructField("resolved_datetime", StringType()),
        StructField("event_cause", StringType()),
        StructField("description", StringType()),
    ]
)

PREDICTIONS = StructType(
    [
        StructField("row_id", LongType(), False),
        StructField("variant", StringType(), False),
        StructField("model", StringType(), False),
        StructField("grid_cell", StringType()),
        StructField("date", DateType()),
        StructField("time_bin", IntegerType()),
        StructField("y_reg", DoubleType()),
        StructField("pred_reg", DoubleType()),
        StructField("y_cls", IntegerType()),
        StructField("pred_cls", IntegerType()),
        StructField("prob_cls", DoubleType()),
    ]
)

RUN_CHECKPOINTS = StructType(
    [
        StructField("run_key", StringType(), False),
        StructField("variant", StringType(), False),
        StructField("model", StringType(), False),
        StructField("completed_at", TimestampType(), False),
        StructField("metrics_json", StringType(), False),
        StructField("reg_artifact", StringType()),
        StructField("cls_artifact", StringType()),
    ]
)

TUNING_RESULTS = StructType(
    [
        StructField("model", StringType(), False),
        StructField("task", StringType(), False),
        StructField("best_params", StringType(), False),
        StructField("best_value", DoubleType(), False),
        StructField("n_trials_completed", IntegerType(), False),
    ]
)

BY_NAME = {
    "violations": VIOLATIONS,
    "incidents": INCIDENTS,
    "predictions": PREDICTIONS,
    "run_checkpoints": RUN_CHECKPOINTS,
    "tuning_results": TUNING_RESULTS,
}
