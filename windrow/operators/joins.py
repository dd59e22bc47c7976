"""Join strategy selection based on measured data size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.session import materialize

# Measured as JSON, which counts strings and arrays at their actual length.
MAX_BROADCAST_BYTES = 128 << 20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it fits within ``MAX_BROADCAST_BYTES``.

    Spark only knows the size of an aggregate after it has started shuffling the other side of the
    join. Measuring first avoids that shuffle. Larger inputs fall back to a shuffle join, where
    adaptive query execution handles skewed keys.
    """
    materialized = materialize(df)
    size_bytes = (
        materialized.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        or 0
    )
    return (
        F.broadcast(materialized) if size_bytes <= MAX_BROADCAST_BYTES else materialized
    )
