"""Built-in jobs that audit a recidivism risk score.

Each job takes ``(spark, data_dir)``, reads the tables in :mod:`evenhand.sources.tables` and returns
a DataFrame. Jobs that write output also take ``output_dir``: pass the same directory again to
reuse or resume a previous run. It defaults to a new directory under ``spark.checkpoint.dir``.
"""
