"""Read a large Parquet dataset in input splits of a few million rows.

Spark divides a scan into one split per core, of up to 128 MB, which in Parquet is tens of millions
of events. A task that shuffles its rows to hundreds of partitions buffers them all in memory first.
To keep tasks small, a large dataset is read as several scans over file subsets, each split per core.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SPLIT = 4_000_000
# The per-scan row limit is at least this fraction of the total, to keep the query plan small.
_SCAN_SHARE = 1 / 64


def read_in_small_splits(df: DataFrame) -> DataFrame:
    """Read all of ``df``, a plain Parquet scan, with about ``ROWS_PER_SPLIT`` rows per task.

    Each file belongs to exactly one scan, so a single file keeps Spark's default splitting.
    """
    if len(df.inputFiles()) < 2:
        return df
    total_rows = df.count()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    rows_per_scan = max(ROWS_PER_SPLIT * num_cores, total_rows * _SCAN_SHARE)
    if total_rows <= rows_per_scan:
        return df
    path_col = df.metadataColumn("_metadata")["file_path"]
    boundaries, scan_rows = [], 0
    for file_path, file_rows in sorted(df.groupBy(path_col).count().collect()):
        if scan_rows and scan_rows + file_rows > rows_per_scan:
            boundaries.append(file_path)
            scan_rows = 0
        scan_rows += file_rows
    # Spark uses path filters to prune the file list before it plans the splits.
    lower_bounds = [F.lit(True), *(path_col >= boundary for boundary in boundaries)]
    upper_bounds = [*(path_col < boundary for boundary in boundaries), F.lit(True)]
    scans = (
        df.filter(low & high)
        for low, high in zip(lower_bounds, upper_bounds, strict=True)
    )
    return reduce(DataFrame.union, scans)
