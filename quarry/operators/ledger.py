"""Sequential stock ledger: allocation requests and returns decided in order.

A request is accepted only if enough units are free at its turn, and a
rejected request uses nothing, so a later smaller request may still succeed.
That makes acceptance depend on every earlier decision for the same item:
a running sum cannot express it. Items are independent, so the work is
split by item: events are hash-partitioned on the item, sorted by arrival
within each partition, and folded in one streaming pass per partition.
The fold keeps only the item's free stock and its open allocations (each
holds at least one unit, so at most the item's stock of them); a busy
item's events are streamed from Spark's sort, never gathered in memory.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EVENT = ["item_id", "start_stock", "kind", "request_id", "ref_id", "quantity"]
DECISION = [("ok", BooleanType()), ("reason", StringType()), ("stock_after", IntegerType()), ("units", IntegerType())]


def _fold(batches):
    """Fold sorted events of whole items; state resets when the item changes."""
    import pyarrow as pa

    item, stock, open_allocations = object(), None, {}
    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in EVENT]
        decisions = []
        for item_id, start_stock, kind, request_id, ref_id, quantity in zip(*columns):
            if item_id != item:
                item, stock, open_allocations = item_id, start_stock, {}
            reason, units = None, None
            if stock is None:
                reason = "unknown_item"
            elif kind == "return":
                units = open_allocations.pop(ref_id, None)
                reason = "not_open" if units is None else None
                stock += units or 0
            elif quantity is None or quantity < 1:
                reason = "bad_quantity"
            elif quantity > stock:
                reason = "insufficient_stock"
            else:
                units = open_allocations[request_id] = quantity
                stock -= quantity
            decisions.append((reason is None, reason, stock, units))
        types = [pa.bool_(), pa.string(), pa.int32(), pa.int32()]
        added = [pa.array(c, t) for c, t in zip(zip(*decisions), types)] if decisions else [pa.array([], t) for t in types]
        yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "ok", "reason", "stock_after", "units"])


def decide(events: DataFrame, partitions: int | None = None) -> DataFrame:
    """``events`` with a decision on each.

    ``events`` has item_id, start_stock (null: no such item), kind ('allocate'
    or 'return'), request_id, ref_id (the allocation a return names), quantity,
    and the arrival order ``ts``, ``part``, ``off``; further columns stay. Added
    are ok, reason, stock_after and units: what an accepted allocation takes or
    a valid return gives back.
    """
    n = partitions or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = events.repartition(n, "item_id").sortWithinPartitions("item_id", "ts", "part", "off")
    schema = StructType([*events.schema.fields, *(StructField(name, kind) for name, kind in DECISION)])
    return ordered.mapInArrow(_fold, schema)
