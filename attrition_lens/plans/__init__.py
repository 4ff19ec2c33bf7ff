"""Jobs: each reads the tables under a base folder and returns a DataFrame.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds the Parquet
tables ``staff``, ``cohort_filters`` and ``staff_export_lines``.
"""
