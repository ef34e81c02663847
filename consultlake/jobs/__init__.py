"""Ready-to-run jobs over a collection folder.

Every function here takes ``(spark, folder)``, where ``folder`` holds the landed tables as
``<name>.parquet``, and returns a DataFrame. They are the entry points a scheduler calls.
"""
