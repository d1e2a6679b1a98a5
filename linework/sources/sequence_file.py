"""SequenceFiles of ``IntWritable`` keys and ``Text`` values.

This is the binary exchange format of older Hadoop jobs.  Spark reads and
writes it only through the RDD API, so rows pass through Python workers
here; use it at the boundary with such jobs, not as a staging format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INT_WRITABLE = "org.apache.hadoop.io.IntWritable"
TEXT = "org.apache.hadoop.io.Text"
SEQUENCE_OUTPUT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"


def write_sequence_file(df: DataFrame, path: str, key: str, value: str) -> None:
    """Write ``(key, value)`` pairs with int keys and text values."""
    pairs = df.select(key, value).rdd.map(lambda row: (int(row[0]), row[1]))
    pairs.saveAsNewAPIHadoopFile(path, SEQUENCE_OUTPUT, keyClass=INT_WRITABLE,
                                 valueClass=TEXT)


def read_sequence_file(spark: SparkSession, path: str, key: str = "key",
                       value: str = "value") -> DataFrame:
    """Read int/text pairs back as a two-column DataFrame."""
    schema = T.StructType([T.StructField(key, T.IntegerType()),
                           T.StructField(value, T.StringType())])
    pairs = spark.sparkContext.sequenceFile(path, INT_WRITABLE, TEXT)
    return spark.createDataFrame(pairs, schema, verifySchema=False)
