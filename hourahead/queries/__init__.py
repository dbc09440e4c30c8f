"""Entry points for running each report and job on a directory of tables.

Each query takes a SparkSession and `sf_dir`, the directory containing `<table>.parquet`, and
returns a DataFrame. Queries that write output use a new directory under `spark.checkpoint.dir`;
call `plans` and `streaming` directly to choose the path. Training queries also take `settings`,
and fit only a few trees by default.

The `*_sql` modules compute the same results in plain DuckDB SQL, as an independent check.
"""

# Query modules, in pipeline order.
TOPICS = (
    "ingest",
    "profiling",
    "cleaning",
    "indicators",
    "joins",
    "features",
    "forecasting",
    "evaluation",
    "upserts",
    "streams",
)
