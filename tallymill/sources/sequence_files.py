"""Read and write points as Hadoop SequenceFile records with text key 'x,y' and integer value 0.

MapReduce clustering jobs store their centroids in this format. Spark supports it only through RDDs,
so this is the only module that uses them; formatting and parsing use the DataFrame API.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, when

from tallymill.functions.vectors import format_point
from tallymill.sources.folders import output_folder
from tallymill.sources.line_formats import POINT_FORMAT


def write_points(points: DataFrame, path: str, replace: bool = False) -> None:
    """Write one record per row of `points` (x, y), one file per task."""
    records = points.select(format_point("x", "y"), lit(0)).rdd.map(tuple)
    with output_folder(points.sparkSession, path, replace) as target:
        records.saveAsNewAPIHadoopFile(
            target,
            "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
            keyClass="org.apache.hadoop.io.Text",
            valueClass="org.apache.hadoop.io.IntWritable",
        )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read raw (key, value) records from a SequenceFile or a folder of SequenceFiles."""
    records = spark.sparkContext.sequenceFile(path)
    return spark.createDataFrame(records, "key string, value int", verifySchema=False)


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Parse points (x, y) from the record keys, in file order. A malformed key fails the read."""
    keys_df = read_records(spark, path).select(col("key").alias("line"))
    parse_error = raise_error(concat(lit("not a point: "), "line"))
    x, y = POINT_FORMAT.fields(col("line")).values()
    return keys_df.select(
        when(POINT_FORMAT.is_malformed(), parse_error).otherwise(x).alias("x"),
        y.alias("y"),
    )
