"""Next-hour electricity demand forecasting for many grids, on Apache Spark.

Layers, from lowest to highest: `functions` provides column expressions, `operators` provides
DataFrame transformations, `sources` and `storage` handle I/O, and `models` trains tree models.
`plans` and `streaming` compose these into jobs, and `queries` runs each on a directory of tables.
"""
