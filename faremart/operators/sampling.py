"""Deterministic fixed-size sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, row_number, xxhash64


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows from each stratum and add the stratum's total row count as ``stratum_rows``.

    Rows with the lowest ``key`` hashes are selected, so the sample does not depend on the physical data layout.
    Spark applies the row number limit in each task before the shuffle, so a large stratum does not cause skew.
    """
    hash_window = Window.partitionBy(*strata).orderBy(
        xxhash64(lit(seed), *strata, key), key
    )
    sampled = (
        df.withColumn("draw", row_number().over(hash_window))
        .filter(col("draw") <= size)
        .drop("draw")
    )
    return sampled.join(
        df.groupBy(*strata).agg(count("*").alias("stratum_rows")), list(strata)
    )
