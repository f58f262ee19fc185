"""Document blocks and corpus-wide aggregation of the keys in each block.

Several operators need a statistic for every n-gram of every document, such as its corpus
frequency. One row per n-gram would shuffle many times the corpus size, and a table of all n-grams
is too large to broadcast. This module uses a request/response exchange instead:

1. Documents are stored in compressed blocks of bounded size.
2. Each block pre-aggregates by key and sends one packed array to each key range. Even a hot key
   that makes up a third of the corpus is sent once per block, not once per occurrence.
3. Each key range aggregates the requests of all blocks and responds with one total per key.
4. Each block is cogrouped with its responses and processed in a single task.

There is one key range per block of text, so the size of a range does not grow with the corpus. In
a very large corpus a block would have only a key or two per range. Requests are then routed through
relays, each of which aggregates one wide range for a subset of blocks and forwards the result.
"""

from __future__ import annotations

import ctypes
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starprep.limits import SizeLimit
from starprep.llm.storage import store
from starprep.llm.words import run_offsets, run_start_mask
from starprep.runtime import write_with_metrics

# Bytes of text that a task processes at once. Longer documents are not split.
BLOCK_BYTES = SizeLimit("spark.starprep.llm.blockBytes", 6 << 20)

# Batch size in bytes for kernels that convert text to Python objects, which use far more memory.
SLICE_BYTES = 1 << 20

# Maximum key ranges that a block or relay sends requests to. Also roughly bounds a range's fan-in.
FAN_OUT = SizeLimit("spark.starprep.llm.fanOut", 16_384)

_REQUEST_SCHEMA = "block bigint, range bigint, keys binary, values binary"
_RESPONSE_SCHEMA = (
    "block bigint, range bigint, values binary, counted_keys bigint, total bigint"
)

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 32

# Packed rows can be megabytes each, so Parquet must check the row group size after every row.
_PACKED_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.check.estimate": "false",
    "parquet.enable.dictionary": "false",
}

Columns = Mapping[str, object]


def map_texts(
    docs: DataFrame,
    kernel: Callable[[pa.Table], Columns],
    schema: str,
    max_bytes: int = sys.maxsize,
) -> DataFrame:
    """Apply ``kernel`` to ``docs`` in batches of one block of text, or ``max_bytes`` if smaller."""
    batch_bytes = min(BLOCK_BYTES.of(docs), max_bytes)
    arrow_schema = _arrow_schema(schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch(batches, batch_bytes):
            yield from _finalize_table(kernel(table), arrow_schema).to_batches()

    return docs.mapInArrow(map_partition, schema)


class KeyGroups:
    """Array elements grouped by key, in ascending order. A key is one or more 64-bit hashes."""

    def __init__(self, keys: np.ndarray):
        key_columns = np.atleast_2d(keys.T)
        self._order = np.argsort(key_columns[0])
        sorted_columns = key_columns.take(self._order, axis=1)
        self._fresh = run_start_mask(*sorted_columns)
        if (
            len(key_columns) > 1
            and (self._fresh != run_start_mask(sorted_columns[0])).any()
        ):
            self._order = np.lexsort(key_columns[::-1])
            self._fresh = run_start_mask(*key_columns.take(self._order, axis=1))

    def examples(self) -> np.ndarray:
        """Return the index of one representative element per group."""
        return self._order[self._fresh]

    def numbers(self) -> np.ndarray:
        """Return the group id of each element."""
        group_ids = np.empty(len(self._order), np.int32)
        group_ids[self._order] = np.cumsum(self._fresh, dtype=np.int32) - 1
        return group_ids

    def combine(self, values: np.ndarray, operation: np.ufunc) -> np.ndarray:
        """Reduce ``values`` within each group using ``operation``."""
        return operation.reduceat(
            values[self._order], np.flatnonzero(self._fresh), dtype=np.int64
        )


@dataclass(frozen=True)
class KeyAggregates:
    """Materialized corpus-wide aggregates for the keys of every block."""

    answers: DataFrame

    def summary(self) -> tuple[int, int]:
        """Return the number of distinct keys with a nonzero count, and the sum of all counts."""
        num_keys, total = self.answers.agg(
            F.sum("counted_keys"), F.sum("total")
        ).first()
        return num_keys or 0, total or 0


@dataclass(frozen=True)
class Blocks:
    """A corpus stored as one row per block, with a key range count derived from its size."""

    rows: DataFrame
    key_ranges: int

    @classmethod
    def of(cls, docs: DataFrame) -> Blocks:
        """Materialize ``docs`` as blocks, so block contents are stable when tasks are rerun."""

        def compress(table: pa.Table) -> Columns:
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd")
            with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
                writer.write_table(table)
            return {"content": [sink.getvalue().to_pybytes()], "bytes": [table.nbytes]}

        compressed = map_texts(docs, compress, "content binary, bytes bigint")
        rows, total_bytes = write_with_metrics(
            compressed.withColumn("block", F.monotonically_increasing_id()),
            lambda df: store(df, {**_PACKED_WRITE_OPTIONS, "compression": "none"}),
            F.sum("bytes"),
        )
        return cls(
            rows.drop("bytes"),
            max(math.ceil((total_bytes or 0) / BLOCK_BYTES.of(docs)), 1),
        )

    def tally(
        self,
        extract_entries: Callable[..., tuple[np.ndarray, np.ndarray]],
        *prior_aggregates: KeyAggregates,
        operation: np.ufunc = np.add,
    ) -> KeyAggregates:
        """Reduce values by key across the whole corpus.

        ``extract_entries`` is called like a `map` kernel and returns a block's keys and values.
        """
        max_fan_out = max(FAN_OUT.of(self.rows), 2)
        num_hops = next(n for n in count(1) if max_fan_out**n >= self.key_ranges)
        fan_out = math.ceil(self.key_ranges ** (1 / num_hops))

        def emit_requests(block_id: int, *inputs: object) -> Columns:
            return _build_requests(
                block_id, *extract_entries(*inputs), operation, fan_out
            )

        ranges_per_hop = [fan_out**hop for hop in range(1, num_hops + 1)]
        responses = _resolve_requests(
            self._apply(emit_requests, _REQUEST_SCHEMA, prior_aggregates),
            ranges_per_hop,
            operation,
        )
        return KeyAggregates(
            store(responses, {**_PACKED_WRITE_OPTIONS, "compression": "zstd"})
        )

    def map(
        self, kernel: Callable[..., Columns], schema: str, *aggregates: KeyAggregates
    ) -> DataFrame:
        """Call ``kernel`` with each block's rows and its key totals from each of ``aggregates``.

        Totals follow the `KeyGroups` order of the keys that the block emitted for that aggregate.
        """
        return self._apply(lambda _, *inputs: kernel(*inputs), schema, aggregates)

    def _apply(
        self,
        kernel: Callable[..., Columns],
        schema: str,
        aggregates: Sequence[KeyAggregates],
    ) -> DataFrame:
        arrow_schema = _arrow_schema(schema)
        aggregate_ids = range(len(aggregates))

        def run_kernel(
            block_id: pa.Scalar, content: pa.Scalar, *totals: np.ndarray
        ) -> pa.Table:
            rows = pa.ipc.open_stream(content.as_buffer()).read_all()
            return _finalize_table(
                kernel(block_id.as_py(), rows, *totals), arrow_schema
            )

        def map_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, content in zip(batch["block"], batch["content"]):
                    yield from run_kernel(block_id, content).to_batches()

        def map_cogroup(row: pa.Table, answers: pa.Table) -> pa.Table:
            per_aggregate = (
                answers.filter(pc.equal(answers["tally"], i)) for i in aggregate_ids
            )
            return run_kernel(
                row["block"][0], row["content"][0], *map(_unpack_totals, per_aggregate)
            )

        if not aggregates:
            return self.rows.mapInArrow(map_partition, schema)
        tagged_responses = [
            aggregate.answers.select(
                "block", "range", "values", F.lit(i).alias("tally")
            )
            for i, aggregate in enumerate(aggregates)
        ]
        responses = reduce(DataFrame.union, tagged_responses).groupBy("block")
        return (
            self.rows.groupBy("block")
            .cogroup(responses)
            .applyInArrow(map_cogroup, schema)
        )


def _resolve_requests(
    requests: DataFrame, ranges_per_hop: Sequence[int], operation: np.ufunc
) -> DataFrame:
    """Resolve ``requests``, given the number of key ranges at this hop and each later one."""

    def aggregate_range(range_requests: pa.Table) -> pa.Table:
        keys, values = _unpack_requests(range_requests)
        groups = KeyGroups(keys)
        totals = groups.combine(values, operation)
        return _build_responses(
            range_requests,
            totals[groups.numbers()],
            np.count_nonzero(totals),
            totals.sum(),
        )

    def forward_requests(relay_requests: pa.Table) -> pa.Table:
        relay_id = relay_requests["relay"][0].as_py()
        return pa.table(
            _build_requests(
                relay_id,
                *_unpack_requests(relay_requests),
                operation,
                ranges_per_hop[1],
            )
        )

    def route_responses(relay_requests: pa.Table, answers: pa.Table) -> pa.Table:
        summary = [pc.sum(answers[name]).as_py() for name in ("counted_keys", "total")]
        return _build_responses(
            relay_requests,
            _unpack_totals(answers)[
                KeyGroups(_unpack_requests(relay_requests)[0]).numbers()
            ],
            *summary,
        )

    if len(ranges_per_hop) == 1:
        return requests.groupBy("range").applyInArrow(aggregate_range, _RESPONSE_SCHEMA)
    relays_per_range = ranges_per_hop[-1] // ranges_per_hop[0]
    relay_key = F.col("range") * relays_per_range + F.pmod(
        F.xxhash64("block"), F.lit(relays_per_range)
    )
    by_relay = requests.withColumn("relay", relay_key).groupBy("relay")
    responses = _resolve_requests(
        by_relay.applyInArrow(forward_requests, _REQUEST_SCHEMA),
        ranges_per_hop[1:],
        operation,
    )
    return by_relay.cogroup(responses.groupBy("block")).applyInArrow(
        route_responses, _RESPONSE_SCHEMA
    )


def _build_requests(
    block_id: int,
    keys: np.ndarray,
    values: np.ndarray,
    operation: np.ufunc,
    num_ranges: int,
) -> Columns:
    """Pre-aggregate a block's values by key and pack them into one row per key range."""
    groups = KeyGroups(keys)
    values = groups.combine(values, operation)
    keys = keys[groups.examples()]
    range_ids = ((np.atleast_2d(keys.T)[0] >> 32) * num_ranges >> 32).view(np.int64)
    range_starts = np.flatnonzero(run_start_mask(range_ids))
    bounds = np.append(range_starts, len(keys))
    return {
        "block": np.full(len(range_starts), block_id),
        "range": range_ids[range_starts],
        "keys": pack(keys, bounds),
        "values": pack(values, bounds),
    }


def _unpack_requests(requests: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated keys and values of ``requests``."""
    values = _unpack(requests["values"])
    return _unpack(requests["keys"]).view(np.uint64).reshape(len(values), -1), values


def _build_responses(
    requests: pa.Table, totals: np.ndarray, counted_keys: int, total: int
) -> pa.Table:
    """Split ``totals`` into one response per request. The first row also holds the summary."""
    bounds = run_offsets(
        pc.binary_length(requests["values"]).to_numpy() // totals.itemsize
    )
    is_first = np.arange(len(requests)) == 0
    return pa.table(
        {
            "block": requests["block"],
            "range": requests["range"],
            "values": pack(totals, bounds),
            "counted_keys": is_first * counted_keys,
            "total": is_first * total,
        }
    )


def _unpack_totals(answers: pa.Table) -> np.ndarray:
    """Return the totals received by one block or relay, in key order."""
    return _unpack(answers.sort_by("range")["values"])


def pack(rows: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the rows between consecutive ``bounds`` into binary values, without copying."""
    offsets = pa.array(bounds * rows.itemsize * math.prod(rows.shape[1:]), pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(rows.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _unpack(packed: pa.ChunkedArray) -> np.ndarray:
    """Decode packed binary values into a flat int64 array."""
    rows = pa.ListArray.from_arrays([0, len(packed)], packed.combine_chunks())
    return np.frombuffer(
        pc.binary_join(rows, pa.scalar(b"", packed.type))[0].as_buffer(), np.int64
    )


def _finalize_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    """Release the memory that a kernel freed, then convert its output to an Arrow table."""
    release_memory()
    return pa.table(columns, schema)


def release_memory() -> None:
    """Return freed memory to the operating system.

    Workers are reused across tasks, and the Arrow and libc allocators would otherwise each retain
    their peak allocation.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def rebatch(batches: Iterable[pa.RecordBatch], target_bytes: int) -> Iterator[pa.Table]:
    """Regroup batches into tables, ending each at the row that reaches ``target_bytes``."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        offsets, start = run_offsets(row_sizes), 0
        while start < len(batch):
            stop = min(
                np.searchsorted(offsets, offsets[start] + remaining_bytes), len(batch)
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.Table.from_batches(pending)
