"""Jobs over the raw tables of a data folder.

Every function takes ``(spark, data_dir)`` plus optional parameters and returns a
DataFrame. Functions ending in ``_job`` also write their outputs (by default to a
new folder below :func:`tessera.session.output_root`) and return the rows they
wrote, read back from storage. ``*_SQL`` constants beside each query state its
result in DuckDB SQL over the same tables, for tests.
"""
