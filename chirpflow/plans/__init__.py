"""Named jobs over a folder of tweet tables.

Every job takes a ``SparkSession`` and the folder holding the tables
(``<table>.parquet``) and returns a DataFrame.  Jobs whose purpose includes
writing (the store, reject tables, topics) perform the write into a fresh
folder under the session's checkpoint folder and return what they wrote.
Some jobs carry ``*_SQL`` constants: DuckDB statements over the same tables
that state the job's result, used by the tests.
"""
