"""Replay stored tables through a streaming job for backfills or testing."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termtally.sources import storage


def replay(
    inputs: Mapping[str, DataFrame],
    start_query: Callable[[], StreamingQuery],
    n_chunks: int = 3,
) -> None:
    """Write each table to its input directory in chunks, running the job after each chunk.

    The job stops once it has caught up and resumes from its checkpoint. Rows are partitioned by
    position, not by key, so duplicates and updates arrive separately and out of order.
    """
    spark = next(iter(inputs.values())).sparkSession
    chunk_col = F.pmod(F.hash(F.monotonically_increasing_id()), n_chunks)
    staging_dirs = {
        input_dir: storage.new_temp_path(spark, "deliveries") for input_dir in inputs
    }
    for input_dir, df in inputs.items():
        storage.make_folder(spark, input_dir)
        df.withColumn("delivery", chunk_col).write.parquet(
            staging_dirs[input_dir], partitionBy="delivery"
        )
    for chunk_id in range(n_chunks):
        for input_dir, staging_dir in staging_dirs.items():
            chunk_dir = f"{staging_dir}/delivery={chunk_id}"
            if storage.exists(spark, chunk_dir):
                storage.move(
                    spark,
                    chunk_dir,
                    f"{input_dir}/{staging_dir.rpartition('/')[2]}-{chunk_id}",
                )
        start_query().awaitTermination()
