"""End-to-end jobs. Each takes a Spark session and a data directory and returns its main result.

Jobs that also write files accept an ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
