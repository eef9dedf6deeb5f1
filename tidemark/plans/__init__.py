"""Named jobs: each wires readers, operators and sinks into one runnable unit.

Every public job takes ``(spark, folder)``, where ``folder`` holds the input
tables as ``<name>.parquet``, and returns a DataFrame.  Jobs that maintain
stored layers write them into a fresh store under ``spark.checkpoint.dir`` and
return the resulting table read back from storage.
"""
