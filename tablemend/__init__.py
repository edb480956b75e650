"""Migrate, repair and audit the tables of an ERP database with Spark.

``functions`` (column expressions), ``operators`` (DataFrame transformations) and ``sources`` (storage I/O) are shared
utilities. The other packages contain the jobs built on them. Every job takes a Spark session and an input directory.
"""

__version__ = "0.1.0"
