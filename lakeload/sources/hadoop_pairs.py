"""Read and write SequenceFiles of text key-value pairs as DataFrames, entirely in the JVM.

Spark supports this format only through the RDD API, and PySpark RDDs would pickle every row
through a Python worker. This module calls the Java RDD API and Spark's Writable converters instead.
Those converters are not a stable interface, and nothing else in the library depends on them.
"""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Hadoop class names for the key/value type, the output format and the compression codecs.
TEXT = "org.apache.hadoop.io.Text"
OUTPUT_FORMAT = "org.apache.hadoop.mapred.SequenceFileOutputFormat"
CODECS = {
    "none": None,
    "snappy": "org.apache.hadoop.io.compress.SnappyCodec",
    "bzip2": "org.apache.hadoop.io.compress.BZip2Codec",
    "deflate": "org.apache.hadoop.io.compress.DeflateCodec",
}


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of SequenceFiles into ``key`` and ``value`` string columns."""
    text_class = spark._jvm.java.lang.Class.forName(TEXT)
    writable_rdd = spark._jsc.sequenceFile(path, text_class, text_class).rdd()
    api = spark._jvm.org.apache.spark.api.python
    to_string = api.WritableToJavaConverter(None)
    string_rdd = api.PythonHadoopUtil.convertRDD(writable_rdd, to_string, to_string)
    jdf = spark._jsparkSession.createDataset(string_rdd, _pair_encoder(spark)).toDF()
    return DataFrame(jdf, spark).toDF("key", "value")


def write(df: DataFrame, path: str, codec: str) -> None:
    """Write two string columns as SequenceFiles in a new directory."""
    jvm = df.sparkSession._jvm
    api = jvm.org.apache.spark.api
    string_rdd = getattr(df._jdf, "as")(_pair_encoder(df.sparkSession)).rdd()
    to_text = api.python.JavaToWritableConverter()
    writable_rdd = api.python.PythonHadoopUtil.convertRDD(
        string_rdd, to_text, to_text
    ).toJavaRDD()
    class_names = filter(None, [TEXT, TEXT, OUTPUT_FORMAT, CODECS[codec]])
    classes = map(jvm.java.lang.Class.forName, class_names)
    api.java.JavaPairRDD.fromJavaRDD(writable_rdd).saveAsHadoopFile(path, *classes)


def _pair_encoder(spark: SparkSession) -> JavaObject:
    encoders = spark._jvm.org.apache.spark.sql.Encoders
    return encoders.tuple(encoders.STRING(), encoders.STRING())
