"""Hadoop SequenceFiles of ``Text`` keys and ``LongWritable`` values.

PySpark's own ``saveAsSequenceFile`` and ``sequenceFile`` pickle every pair through Python,
and the first types each value by its size, giving ``IntWritable`` for small numbers and
``LongWritable`` for large ones, which cannot share one file. Here the rows stay in the JVM:
Hadoop's input and output formats read and write the files, and Spark's standard converters
turn the pairs of a typed ``(String, Long)`` dataset into ``Text`` and ``LongWritable`` and
back. This needs a classic (non-Connect) session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT_CLASS = "org.apache.hadoop.io.Text"
LONG_CLASS = "org.apache.hadoop.io.LongWritable"
INPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.input.SequenceFileInputFormat"
OUTPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"


def write_sequence_file(df: DataFrame, path: str, key: str, value: str) -> None:
    """Write ``(key, value)`` rows as a SequenceFile of ``Text`` and ``LongWritable``."""
    spark = df.sparkSession
    jvm = spark._jvm
    encoders = jvm.org.apache.spark.sql.Encoders
    typed = df.select(F.col(key).cast("string"), F.col(value).cast("long"))
    pairs = getattr(typed._jdf, "as")(encoders.tuple(encoders.STRING(), encoders.LONG())).rdd()
    to_writable = jvm.org.apache.spark.api.python.JavaToWritableConverter()
    writables = jvm.org.apache.spark.api.python.PythonHadoopUtil.convertRDD(pairs, to_writable, to_writable)
    java_class = jvm.java.lang.Class.forName
    jvm.org.apache.spark.api.java.JavaPairRDD.fromJavaRDD(writables.toJavaRDD()).saveAsNewAPIHadoopFile(
        path, java_class(TEXT_CLASS), java_class(LONG_CLASS), java_class(OUTPUT_FORMAT)
    )


def read_sequence_file(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """Read a ``Text``/``LongWritable`` SequenceFile back as ``key string, value bigint``."""
    jvm, context = spark._jvm, spark.sparkContext._jsc
    java_class = jvm.java.lang.Class.forName
    conf = context.hadoopConfiguration()
    files = context.newAPIHadoopFile(path, java_class(INPUT_FORMAT), java_class(TEXT_CLASS), java_class(LONG_CLASS), conf)
    shared = context.broadcast(jvm.org.apache.spark.util.SerializableConfiguration(conf))
    to_java = jvm.org.apache.spark.api.python.WritableToJavaConverter(shared)
    pairs = jvm.org.apache.spark.api.python.PythonHadoopUtil.convertRDD(files.rdd(), to_java, to_java)
    encoders = jvm.org.apache.spark.sql.Encoders
    typed = spark._jsparkSession.createDataset(pairs, encoders.tuple(encoders.STRING(), encoders.LONG()))
    return DataFrame(typed.toDF(), spark).toDF(key, value)
