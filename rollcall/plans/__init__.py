"""Ready-to-run reports and jobs: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is the folder holding the warehouse tables as parquet datasets.
"""
