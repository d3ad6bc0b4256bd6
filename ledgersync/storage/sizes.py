"""Estimate partition counts from input size."""

from pyspark.sql import DataFrame

# Maximum number of file sizes to fetch; with more files, the total is extrapolated from a sample.
_FILE_SAMPLE_SIZE = 256
_MAX_TASKS = 1 << 15


def estimate_num_partitions(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate one partition per ``bytes_per_task`` of input files, and at least one per core.

    ``spark.sql.shuffle.partitions`` is the fallback when ``df`` has no input files, and
    replaces ``_MAX_TASKS`` as the upper bound if it is higher.
    """
    spark = df.sparkSession
    files = sorted(df.inputFiles())
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if not files:
        return shuffle_partitions
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    sampled_files = files[:: 1 + len(files) // _FILE_SAMPLE_SIZE]
    paths = map(hadoop_path, map(spark._jvm.java.net.URI, sampled_files))
    sizes = [
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    ]
    estimate = 1 + sum(sizes) * len(files) // (len(sizes) * bytes_per_task)
    return max(
        spark.sparkContext.defaultParallelism,
        min(estimate, max(_MAX_TASKS, shuffle_partitions)),
    )
