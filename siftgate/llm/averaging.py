"""Parameter averaging for model replicas trained in parallel tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from siftgate.llm.arrays import binary_array
from siftgate.llm.corpus import store

REPLICA_SCHEMA = "replica long, block int, weight double, values binary"

_BLOCK = 1 << 12
_FAN_IN = 1_024


def to_replica_batch(
    replica_id: int, weight: float, parameters: np.ndarray
) -> pa.RecordBatch:
    """Split a replica's parameters into a record batch of blocks that can be averaged independently."""
    offsets = np.append(np.arange(0, len(parameters), _BLOCK), len(parameters))
    num_blocks = len(offsets) - 1
    return pa.record_batch(
        {
            "replica": np.full(num_blocks, replica_id),
            "block": np.arange(num_blocks, dtype=np.int32),
            "weight": np.full(num_blocks, float(weight)),
            "values": binary_array(parameters.astype(np.float32), offsets).cast(
                pa.binary()
            ),
        }
    )


def average_replicas(replicas: DataFrame) -> np.ndarray | None:
    """Return the weighted mean of the replicas, or None if there are none. Only the mean is collected to the driver."""
    for key_expr in (f"replica DIV {_FAN_IN}", "0L"):
        grouped = replicas.selectExpr(
            f"{key_expr} AS replica", "block", "weight", "values"
        ).groupBy("replica", "block")
        replicas = grouped.applyInArrow(_weighted_mean, REPLICA_SCHEMA)
    blocks = sorted(
        store(replicas.select("block", "values"), "model-average").collect()
    )
    return (
        np.concatenate([np.frombuffer(values, np.float32) for _, values in blocks])
        if blocks
        else None
    )


def _weighted_mean(rows: pa.Table) -> pa.Table:
    weights = rows["weight"].to_numpy()
    values = np.stack(
        [np.frombuffer(block, np.float32) for block in rows["values"].to_pylist()]
    )
    mean = np.average(values, axis=0, weights=weights).astype(np.float32)
    return pa.table(
        [rows["replica"][:1], rows["block"][:1], [weights.sum()], [mean.tobytes()]],
        rows.column_names,
    )
