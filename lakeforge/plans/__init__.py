"""End-to-end jobs: operators bound to concrete tables.

Each public job function takes ``(spark, data_folder)`` and returns a
DataFrame; SQL constants beside a job state the same result in plain SQL
over the landing tables and are used to test it.
"""
