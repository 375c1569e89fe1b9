"""Named jobs: operators composed over the project's tables.

Every job takes a ``SparkSession`` and the folder holding the tables
(``<folder>/<table>.parquet``), plus its parameters with sensible defaults,
and returns its result as a DataFrame. Jobs that save files write them to new
folders below the shared work folder unless given a path.
"""
