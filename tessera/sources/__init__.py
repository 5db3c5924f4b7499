"""Readers and writers: Parquet tables, text files, key-value text and SequenceFiles."""
