"""Runnable jobs that read inputs, apply operators and produce outputs.

A job takes the SparkSession and ``data``, which specifies its input sources (see
``clipwatch.sources.inputs``), and returns a DataFrame. A job that writes files or tables also takes
``out``, its output folder, which defaults to a new folder under ``spark.checkpoint.dir``.
"""
