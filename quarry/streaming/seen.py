"""Streams without repeated messages.

A broker numbers the messages of each topic partition without gaps, so what
has been seen is kept as ranges of offsets. What a stream remembers grows with
the gaps between them, not with the messages: once all messages of a stretch
have come, in any order, one range is left of them.

A stateful Python operator gets its rows one by one, so messages travel
through it in packs: many messages of one stretch in one row, as Arrow data.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from quarry.session import use_state_on_disk

if TYPE_CHECKING:
    import pandas as pd
    import pyarrow as pa

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Offsets of a partition that share one state; a busy partition is so spread over tasks.
STRETCH = 1 << 20

#: Bytes of messages in a pack, about.
PACK_BYTES = 16 << 20

STRETCH_KEYS = ["topic", "partition", "stretch"]


def added(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ranges (the ends not included) with single ``offsets`` that are in none of them."""
    starts, ends = np.concatenate((starts, offsets)), np.concatenate((ends, offsets + 1))
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    apart = starts[1:] > ends[:-1]
    return starts[np.concatenate(([True], apart))], ends[np.concatenate((apart, [True]))]


def pack(batch: pa.RecordBatch) -> bytes:
    import pyarrow as pa

    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(packed: bytes) -> pa.RecordBatch:
    import pyarrow as pa

    with pa.ipc.open_stream(packed) as reader:
        return reader.read_next_batch()


def pack_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Messages with their ``stretch`` as packs, each of one stretch."""
    import pyarrow as pa

    for batch in batches:
        if not batch.num_rows:
            continue
        most = max(1, PACK_BYTES * batch.num_rows // max(1, batch.nbytes))
        groups = batch.select(STRETCH_KEYS).to_pandas().groupby(STRETCH_KEYS, sort=False, dropna=False).ngroup().to_numpy()
        order = np.argsort(groups, kind="stable")
        messages = batch.drop_columns(["stretch"])
        parts = [rows[i:i + most] for rows in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1)
                 for i in range(0, len(rows), most)]
        keys = batch.select(STRETCH_KEYS).take(pa.array([rows[0] for rows in parts]))
        packs = pa.array([pack(messages.take(pa.array(rows))) for rows in parts], pa.binary())
        yield pa.RecordBatch.from_arrays([*keys.columns, packs], names=[*STRETCH_KEYS, "messages"])


def unpack_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed in batch.column(0):
            yield unpack(packed.as_buffer())


class SeenOffsets(StatefulProcessor):
    """Passes on each offset of its stretch once."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.ranges = handle.getValueState("ranges", "starts array<bigint>, ends array<bigint>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        kept = self.ranges.get() if self.ranges.exists() else ([], [])
        starts, ends = (np.array(part, np.int64) for part in kept)
        known = starts, ends
        for frame in rows:
            frame = frame.drop_duplicates("offset")
            offsets = frame["offset"].to_numpy()
            place = np.searchsorted(starts, offsets, side="right") - 1
            new = (place < 0) | (offsets >= ends[place]) if len(starts) else np.ones(len(offsets), bool)
            if new.any():
                starts, ends = added(starts, ends, offsets[new])
                yield frame[new]
        if starts is not known[0]:
            self.ranges.update((starts.tolist(), ends.tolist()))

    def close(self) -> None:
        pass


class SeenInPacks(SeenOffsets):
    """Passes on packs with each offset of their stretch once."""

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        import pandas as pd
        import pyarrow as pa

        def offsets() -> Iterator[pd.DataFrame]:
            for packed in (packed for frame in rows for packed in frame["messages"]):
                self.messages = unpack(packed)
                yield pd.DataFrame({"offset": self.messages.column("offset").to_numpy(zero_copy_only=False)})

        for new in super().handleInputRows(key, offsets(), timerValues):
            yield pd.DataFrame({"messages": [pack(self.messages.take(pa.array(new.index.to_numpy())))]})


def unseen_messages(messages: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) of a stream once, whatever the order and the batches in which messages come."""
    use_state_on_disk(messages.sparkSession)
    stretches = messages.withColumn("stretch", F.floor(F.col("offset") / STRETCH))
    packs = stretches.mapInArrow(pack_stretches, "topic string, `partition` int, stretch bigint, messages binary")
    unseen = packs.groupBy(*STRETCH_KEYS).transformWithStateInPandas(SeenInPacks(), "messages binary", "Append", "None")
    return unseen.mapInArrow(unpack_messages, messages.schema)
