"""Archives: Hadoop SequenceFiles of (path, bytes) that pack millions of small files into a few large ones.

Spark reads and writes this format only through RDDs. PySpark RDDs would pickle every record, so this module converts
directly between JVM RDDs and DataFrames, and no record passes through Python.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Optional key suffix, `;<received_at in microseconds>;<file_id>`, used to order the revisions of a file.
_DELIVERY_STAMP = r";(-?\d+);(-?\d+)\z"

_COMPRESSION = {
    "mapreduce.output.fileoutputformat.compress": "true",
    "mapreduce.output.fileoutputformat.compress.type": "BLOCK",
    "mapreduce.output.fileoutputformat.compress.codec": "org.apache.hadoop.io.compress.SnappyCodec",
}


def write_archive(files: DataFrame, output_dir: str, stamped: bool = False) -> None:
    """Write one record per file to a new directory. Content is never decoded; null is written as empty bytes.

    If `stamped` is set, the file's received_at and file_id are appended to each path, so that a build can
    identify the latest revision of an article.
    """
    key = F.col("file_path")
    if stamped:
        key = F.concat_ws(
            ";", key, F.coalesce(F.unix_micros("received_at"), F.lit(0)), "file_id"
        )
    spark = files.sparkSession
    jvm = spark._jvm
    encoders = spark._jvm.org.apache.spark.sql.Encoders
    key_value_df = files.select(key, F.coalesce("content", F.lit(b""))).toDF(
        "key", "value"
    )
    pair_rdd = getattr(key_value_df._jdf, "as")(
        encoders.tuple(encoders.STRING(), encoders.BINARY())
    ).rdd()
    converter = jvm.org.apache.spark.api.python.JavaToWritableConverter()
    writable_rdd = jvm.org.apache.spark.api.python.PythonHadoopUtil.convertRDD(
        pair_rdd, converter, converter
    )

    hadoop_conf = jvm.org.apache.hadoop.conf.Configuration(
        spark._jsc.hadoopConfiguration()
    )
    for name, value in _COMPRESSION.items():
        hadoop_conf.set(name, value)
    output_format = jvm.java.lang.Class.forName(
        "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
    )
    java_pair_rdd = jvm.org.apache.spark.api.java.JavaPairRDD.fromJavaRDD(
        writable_rdd.toJavaRDD()
    )
    java_pair_rdd.saveAsNewAPIHadoopFile(
        output_dir, *_get_writable_classes(spark), output_format, hadoop_conf
    )


def scan_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the raw (file_path, content) records of an archive, exactly as stored."""
    encoders = spark._jvm.org.apache.spark.sql.Encoders
    classes = _get_writable_classes(spark)
    writable_rdd = spark._jsc.sequenceFile(
        archive_dir, *classes, spark.sparkContext.defaultParallelism
    )
    dataset = spark._jsparkSession.createDataset(
        writable_rdd.rdd(), encoders.tuple(*map(encoders.bean, classes))
    )
    # The reader reuses its buffers, so only the first `length` bytes belong to the current record.
    return DataFrame(dataset.toDF(), spark).selectExpr(
        "string(substring(_1.bytes, 1, _1.length)) AS file_path",
        "substring(_2.bytes, 1, _2.length) AS content",
    )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the files of an archive as (file_id, file_path, content, received_at).

    If a key has no delivery suffix, received_at is null and file_id is a hash of the path and content.
    """
    micros, file_id = (
        F.regexp_extract("file_path", _DELIVERY_STAMP, i).try_cast("bigint")
        for i in (1, 2)
    )
    return scan_archive(spark, archive_dir).select(
        F.coalesce(file_id, F.xxhash64("file_path", "content")).alias("file_id"),
        F.regexp_replace("file_path", _DELIVERY_STAMP, "").alias("file_path"),
        "content",
        F.timestamp_micros(micros).alias("received_at"),
    )


def _get_writable_classes(spark: SparkSession) -> list:
    return [
        spark._jvm.java.lang.Class.forName(f"org.apache.hadoop.io.{name}")
        for name in ("Text", "BytesWritable")
    ]
