"""Named queries. Each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding the source tables as ``<name>.parquet``.
"""
