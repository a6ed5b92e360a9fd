"""Predefined analyses over a data directory.

Each public function takes ``(spark, data_dir)``, where ``data_dir`` holds the tables of ``kilocast.sources.tables``,
and returns a DataFrame. Functions that write output also take an ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``.
"""
