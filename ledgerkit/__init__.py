"""ledgerkit: the monthly bank reporting job and its companions, built on the PySpark DataFrame API.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame
operators), ``sources`` (reads, delivered files, writers), ``plans`` (jobs taking
``(spark, base_dir)``) and ``streaming`` (Structured Streaming variants).
"""
