"""Preprocessed training data cached in Spark as NumPy blocks, for iterative training on large datasets.

A block contains the scaled ``numbers`` and categorical ``codes``, with one array row per feature, and the boolean
arrays ``labels`` and ``held_out``. Categories are stored as 1-based indices instead of one-hot vectors.
"""

import gc
import pickle
import socket
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from copy import copy
from functools import partial, reduce
from math import ceil
from operator import itemgetter
from types import ModuleType
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.functions.columns import nan_as_null
from riskloom.operators.preparation import Preparation

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 1 << 16
# Maximum number of partition results merged by a single task or by the driver.
FAN_IN = 64
# Each task unpickles a fresh copy of this module's globals, so a sentinel module marks a worker as initialised.
WORKER_MARK = "riskloom_block_worker"
# Blocks are already pickled. PySpark's usual storage levels would also decompress and copy them on every pass.
AS_PICKLED = StorageLevel.MEMORY_AND_DISK_DESER
# After freeing an allocation this large, the C allocator reuses memory for smaller arrays instead of calling mmap.
SCRATCH_BYTES = 24 << 20

Block = dict[str, np.ndarray]


def pack_blocks(rows: DataFrame, preparation: Preparation) -> DataFrame:
    """Preprocess raw features and pack them with ``y_true`` and ``held_out`` into blocks, without a shuffle."""
    numeric_columns = [
        rule.scale(nan_as_null(rows, name))
        for name, rule in preparation.number_rules().items()
    ]
    categorical_columns = [
        rule.position(nan_as_null(rows, name))
        for name, rule in preparation.code_rules().items()
    ]
    n_numeric = len(numeric_columns)
    code_dtype = np.min_scalar_type(max(category_counts(preparation), default=0))

    def build_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        labels, held_out, *features = (
            values.to_numpy() for values in pa.Table.from_batches(batches).columns
        )
        block = {
            "numbers": np.array(features[:n_numeric], float).reshape(-1, len(labels)),
            "codes": np.array(features[n_numeric:], code_dtype).reshape(
                -1, len(labels)
            ),
            "labels": labels,
            "held_out": held_out,
        }
        return pa.record_batch({"block": [pickle.dumps(block)]})

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_batches = []
        for batch in filter(len, batches):
            buffered_batches.append(batch)
            if sum(map(len, buffered_batches)) >= BLOCK_ROWS:
                yield build_block(buffered_batches)
                buffered_batches = []
        if buffered_batches:
            yield build_block(buffered_batches)

    columns = enumerate(
        [
            col("y_true").cast("int") == 1,
            col("held_out"),
            *numeric_columns,
            *categorical_columns,
        ]
    )
    return rows.select(*(column.alias(f"_{i}") for i, column in columns)).mapInArrow(
        pack_partition, "block binary"
    )


def unpack_blocks(df: DataFrame) -> RDD:
    return df.rdd.map(lambda row: pickle.loads(row.block))


def category_counts(preparation: Preparation) -> list[int]:
    """Return the number of known categories for each categorical feature."""
    return [len(rule.codes) for rule in preparation.code_rules().values()]


def select_rows(block: Block, indexer: np.ndarray | slice) -> Block:
    return {
        name: np.ascontiguousarray(values[..., indexer])
        for name, values in block.items()
    }


@contextmanager
def held(blocks: RDD, copies: int = 1) -> Iterator[RDD]:
    """Lazily persist ``blocks`` with a replication factor of ``copies``, and unpersist them on exit."""
    level = copy(AS_PICKLED)
    level.replication = copies
    try:
        yield blocks.persist(level)
    finally:
        blocks.unpersist()


def _set_up_worker() -> ModuleType:
    """Initialise the worker once and freeze its objects, as GC after each task would take longer than a pass."""
    if WORKER_MARK not in sys.modules:
        worker = sys.modules[WORKER_MARK] = ModuleType(WORKER_MARK)
        gc.collect()
        worker.connections = [
            obj for obj in gc.get_objects() if type(obj) is socket.socket
        ]
        gc.freeze()
        np.empty(SCRATCH_BYTES, np.uint8)
    return sys.modules[WORKER_MARK]


def _enable_tcp_quickack() -> None:
    """Disable Nagle's algorithm and delayed ACKs on worker sockets, as their 40 ms stall is longer than a pass.

    The OS re-enables delayed ACKs after each response. Sockets that do not support these options are skipped.
    """
    for connection in _set_up_worker().connections:
        with suppress(OSError, AttributeError):
            connection.setsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY, 1)
            connection.setsockopt(socket.IPPROTO_TCP, socket.TCP_QUICKACK, 1)


def each_block(work: Callable[[Block], Any], own: Iterator[Block]) -> Iterator[Any]:
    """Apply ``work`` to each block in a partition, with the worker tuned for short tasks."""
    _enable_tcp_quickack()
    for block in own:
        yield work(block)
        _enable_tcp_quickack()


class PickledFunction:
    """Wrapper that pickles a function once for reuse across passes. Tasks unpickle it as the plain function."""

    def __init__(self, function: Callable[..., Any]) -> None:
        self.function = function
        self.pickled = cloudpickle.dumps(function)

    def __call__(self, *args: Any) -> Any:
        return self.function(*args)

    def __reduce__(self) -> tuple[Callable[[bytes], Any], tuple[bytes]]:
        return pickle.loads, (self.pickled,)


@PickledFunction
def _aggregate_partition(
    summary: Callable[[Block], Any],
    merge: Callable[[Any, Any], Any],
    index: int,
    own: Iterator[Block],
) -> Iterator[tuple[int, Any]]:
    summaries = each_block(summary, own)
    if (first := next(summaries, None)) is not None:
        yield index, reduce(merge, summaries, first)


def summarise(
    blocks: RDD, summary: Callable[[Block], Any], merge: Callable[[Any, Any], Any]
) -> Any:
    """Merge all block summaries. Unlike ``treeReduce``, this preserves order, so float sums are deterministic."""

    def merge_in_order(indexed_results: Iterable[tuple[int, Any]]) -> Any:
        return reduce(
            merge, map(itemgetter(1), sorted(indexed_results, key=itemgetter(0)))
        )

    partials = blocks.mapPartitionsWithIndex(
        partial(_aggregate_partition, summary, merge)
    )
    n_partitions = blocks.getNumPartitions()
    while n_partitions > FAN_IN:
        n_partitions = ceil(n_partitions / FAN_IN)
        partials = partials.groupBy(
            lambda pair: pair[0] // FAN_IN, n_partitions, int
        ).mapValues(merge_in_order)
    return merge_in_order(partials.collect())
