"""The corpus pipeline: clean, deduplicate, decontaminate, mix and shard the documents.

Every stage takes (spark, docs, data_dir) and works on all documents that the one before it
kept. All but the last return the columns of ``documents``. Rows that repeat an id stay or go
together, and an empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import mark_benchmark
from tessera.llm.jaccard_join import link_similar
from tessera.llm.repetition import judge_repetition
from tessera.llm.size_sharding import shard_by_size
from tessera.llm.source_mixing import mix_sources, repeat_documents
from tessera.llm.storage import broadcast_if_small, stored
from tessera.sources.tables import read_table


def keep_readable(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive, null texts included."""
    return judge_repetition(docs).filter("kept").select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of every group of near copies, keep the document with the least id; rows without an id stay."""
    linked = link_similar(docs.select("doc_id", "text")).filter("doc_id <> component_id")
    copies = stored(linked.select("doc_id").distinct(), "near-copies")
    return docs.join(broadcast_if_small(copies), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item."""
    marked = mark_benchmark(docs, read_table(spark, data_dir, "benchmark"))
    return marked.filter(F.size("hits") == 0).select(docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take whole documents by source weight; a document taken n times gives n rows."""
    return repeat_documents(mix_sources(docs, whole_documents=True)).select(docs.columns)


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard of each row and its slot there."""
    return shard_by_size(docs)


STAGES = [
    ("quality rules", keep_readable),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark),
    ("source mixing", mix_by_weight),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again by the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
