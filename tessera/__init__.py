"""tessera: Spark-native batch and streaming jobs for text, numbers, graphs and keyed data.

Every operator is a plain function that takes and returns DataFrames, so it composes
with ``DataFrame.transform`` and leaves physical planning to Catalyst and adaptive
query execution. Jobs in :mod:`tessera.plans` and :mod:`tessera.streaming` read the
raw tables from a folder, run the operators and write their outputs.
"""

__version__ = "0.1.0"
