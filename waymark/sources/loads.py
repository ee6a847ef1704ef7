"""Split historical data into consecutive loads to backfill an incremental job."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx


def split_into_loads(df: DataFrame, sequence_col: str, n_loads: int) -> list[DataFrame]:
    """Split all rows into similarly sized loads covering ascending ranges of ``sequence_col``."""
    if n_loads < 1:
        raise ValueError("n_loads must be at least 1")
    percentiles = [i / n_loads for i in range(n_loads)]
    bounds = (
        df.agg(percentile_approx(sequence_col, percentiles, 1000)).first()[0]
        or [0] * n_loads
    )
    loads = []
    for start, end in pairwise([None, *bounds[1:], None]):
        load = df if start is None else df.filter(col(sequence_col) >= start)
        loads.append(load if end is None else load.filter(col(sequence_col) < end))
    return loads
