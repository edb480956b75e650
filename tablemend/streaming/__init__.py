"""Structured Streaming versions of the audits and imports, for data that keeps arriving while a migration runs.

These jobs accept arbitrarily late data, so they use no watermarks. Their state grows with the number of keys and is
stored in RocksDB.
"""
