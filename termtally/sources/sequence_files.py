"""Read and write documents as Hadoop SequenceFiles, for tools that do not support Parquet.

Each record's key is the document path as ``Text``, and its value is the document's bytes. Files
are block-compressed and splittable. Spark supports this format only through pair RDDs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.sources import storage

KEY_CLASS = "org.apache.hadoop.io.Text"
VALUE_CLASS = "org.apache.hadoop.io.BytesWritable"
OUTPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
COMPRESSION = {
    "mapreduce.output.fileoutputformat.compress": "true",
    "mapreduce.output.fileoutputformat.compress.type": "BLOCK",
}
# Magic bytes and format version, followed by the length-prefixed key class name.
HEADER = b"SEQ\x06" + bytes([len(KEY_CLASS)]) + KEY_CLASS.encode()


def is_sequence_file(spark: SparkSession, path: str) -> bool:
    """Return whether the file is a SequenceFile with ``Text`` keys."""
    return storage.read_first_bytes(spark, path, len(HEADER)) == HEADER


def write_sequence_files(files: DataFrame, path: str) -> DataFrame:
    """Write ``file_path`` and ``content`` to a new path, one file per partition, and read them back."""
    storage.require_absent(files.sparkSession, path)
    records = files.select("file_path", F.coalesce("content", F.lit("")).cast("binary"))
    records.rdd.map(tuple).saveAsNewAPIHadoopFile(
        path, OUTPUT_FORMAT, KEY_CLASS, VALUE_CLASS, conf=COMPRESSION
    )
    return read_sequence_files(files.sparkSession, path)


def read_sequence_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_path`` and ``content`` from a file or directory. Values may be bytes or ``Text``."""
    # Set the batch size explicitly, or Spark assumes all documents are as small as the first ones.
    records = spark.sparkContext.sequenceFile(path, batchSize=16)
    binary_records = records.mapValues(
        lambda value: value.encode() if isinstance(value, str) else value
    )
    files = spark.createDataFrame(
        binary_records, "file_path string, content binary", verifySchema=False
    )
    return files.withColumn("content", F.col("content").cast("string"))
