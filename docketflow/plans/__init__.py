"""Ready-made queries over a folder of case tables.

Every public query takes ``(spark, folder)`` plus optional keyword parameters
and returns a DataFrame; queries that write tables do so under the session's
``spark.checkpoint.dir`` and return what they wrote, read back.
"""
