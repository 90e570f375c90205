"""Office services as table jobs: equipment allocation, room booking,
access checks, the organization tree and the user table.

Requests arrive as JSON messages on topics; each job takes the distinct
messages of its topic in (broker time, partition, offset) order and returns
decisions or new table snapshots instead of acting on one request at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import ledger
from quarry.operators.joins import join_lookup_default
from quarry.session import use_utc
from quarry.sources.messages import payload_text, read_topics
from quarry.tables import read_table

EQUIPMENT_REQUEST = (
    "action string, requestId bigint, itemId bigint, userId bigint, quantity int, purpose string, "
    "allocationRequestId bigint, returnCondition string"
)
MEETING_REQUEST = (
    "requestId bigint, title string, description string, roomId bigint, startTime bigint, endTime bigint, "
    "location string, organizerId bigint, participants array<bigint>"
)


def _order_cols():
    return [F.col("timestamp").alias("ts"), F.col("partition").alias("part"), F.col("offset").alias("off")]


# ---------------------------------------------------------------- equipment

def equipment_requests(spark: SparkSession, base: str) -> DataFrame:
    msgs = read_topics(spark, base, "topic_messages", ["equipment-requests"], ["timestamp", "value"])
    p = F.from_json(payload_text(), EQUIPMENT_REQUEST)
    return msgs.select(p.alias("p"), *_order_cols()).select("p.*", "ts", "part", "off")


def equipment_items(spark: SparkSession, base: str) -> DataFrame:
    """Active equipment resources with their starting stock (null = 0)."""
    r = read_table(spark, base, "resources")
    return r.where((F.col("kind") == "equipment") & F.col("is_active")).select(
        F.col("resource_id").alias("item_id"), F.col("name").alias("item_name"),
        F.coalesce(F.col("available"), F.lit(0)).alias("start_stock"))


def equipment_decisions(spark: SparkSession, base: str) -> DataFrame:
    """Every allocation request, and every return that names one, decided in arrival order.

    A return gets its item and user from its allocation: both have the same
    ``ref_id``, by which they meet. So the topic is read and decided once.
    """
    use_utc(spark)
    reqs = equipment_requests(spark, base).where(F.col("action").isin("allocate", "return"))
    allocates = F.col("kind") == "allocate"
    events = reqs.select(
        F.col("action").alias("kind"), F.col("requestId").alias("request_id"), "quantity", "ts", "part", "off",
        F.when(F.col("action") == "allocate", F.col("requestId")).otherwise(F.col("allocationRequestId")).alias("ref_id"),
        F.col("itemId").alias("item_id"), F.col("userId").alias("user_id"), F.col("returnCondition").alias("condition"))
    # a return that names no allocation is never valid; requests without an id are each by themselves
    events = events.where(allocates | F.col("ref_id").isNotNull())
    together = Window.partitionBy("ref_id", F.when(F.col("ref_id").isNull(), F.col("off")))
    events = events.withColumns({c: F.when(allocates, F.col(c)).otherwise(F.max(F.when(allocates, F.col(c))).over(together))
                                 for c in ("item_id", "user_id")})
    events = events.where(allocates | F.col("item_id").isNotNull())
    return ledger.decide(events.join(equipment_items(spark, base), "item_id", "left"))


def equipment_allocation(spark: SparkSession, base: str) -> DataFrame:
    """One decision per allocation request, in arrival order."""
    return equipment_decisions(spark, base).where("kind = 'allocate'").select(
        "request_id", "item_id", "user_id", "quantity", F.col("ok").alias("accepted"), "reason", "stock_after")


def equipment_release(spark: SparkSession, base: str) -> DataFrame:
    """Valid returns: the allocation's item, user and quantity, the condition
    ('Good' when not given) and one notice per returned unit."""
    return equipment_decisions(spark, base).where("kind = 'return' AND ok").select(
        "request_id", F.col("ref_id").alias("allocation_request_id"), "item_id", "user_id",
        F.col("units").alias("quantity"), F.coalesce("condition", F.lit("Good")).alias("condition"),
        F.col("units").alias("notices"))


def outstanding_allocations(spark: SparkSession, base: str, as_of: str = "2024-03-11 00:00:00") -> DataFrame:
    """Accepted allocations made by ``as_of`` and not validly returned by then."""
    done = equipment_decisions(spark, base).where(F.col("ok") & (F.col("ts") <= F.to_timestamp(F.lit(as_of))))
    returned = F.max(F.col("kind") == "return").over(Window.partitionBy("ref_id"))
    return done.withColumn("returned", returned).where("NOT returned").select(
        "request_id", "item_id", "item_name", "user_id", "quantity", F.col("ts").alias("allocated_at"))


def equipment_stock_levels(spark: SparkSession, base: str) -> DataFrame:
    """Start stock, final stock and units still out, per active equipment item."""
    change = F.when(F.col("kind") == "allocate", F.col("units")).otherwise(-F.col("units"))
    out_now = equipment_decisions(spark, base).where("ok").groupBy("item_id").agg(F.sum(change).alias("out"))
    units = F.coalesce(F.col("out"), F.lit(0)).cast("int")
    return equipment_items(spark, base).join(out_now, "item_id", "left").select(
        "item_id", F.col("start_stock").cast("int").alias("start_stock"),
        (F.col("start_stock") - units).cast("int").alias("final_stock"), units.alias("allocated_units"))


def allocation_item_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Each allocation request with its item as a nested record, or a placeholder."""
    reqs = equipment_requests(spark, base).where(F.col("action") == "allocate")
    resources = read_table(spark, base, "resources")
    j = join_lookup_default(
        reqs, resources, "itemId", "resource_id", "item",
        fields={"id": F.col("resource_id"), "name": F.col("name"), "kind": F.col("kind"), "status": F.col("status")},
        default={"id": F.col("itemId"), "name": F.lit("Unknown"), "kind": F.lit(None).cast("string"),
                 "status": F.lit("unknown")})
    return j.select(F.col("requestId").alias("request_id"), "item")


# ---------------------------------------------------------------- the same results in SQL (DuckDB dialect), checked by the tests

# The ledger as a recursive query: per item, step through events in arrival
# order carrying the free stock and the list of open allocations.
_LEDGER_SQL = """RECURSIVE
msgs AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM topic_messages
         WHERE topic = 'equipment-requests'),
req AS (
  SELECT json_extract_string(v, '$.action') AS action,
         CAST(json_extract(v, '$.requestId') AS BIGINT) AS request_id,
         CAST(json_extract(v, '$.itemId') AS BIGINT) AS item_id,
         CAST(json_extract(v, '$.userId') AS BIGINT) AS user_id,
         CAST(json_extract(v, '$.quantity') AS INTEGER) AS quantity,
         CAST(json_extract(v, '$.allocationRequestId') AS BIGINT) AS ref,
         json_extract_string(v, '$.returnCondition') AS return_condition,
         ts, part, off
  FROM (SELECT decode(value) AS v, "timestamp" AS ts, "partition" AS part, "offset" AS off FROM msgs)),
items AS (SELECT resource_id AS item_id, name AS item_name, COALESCE(available, 0) AS start_stock
          FROM resources WHERE kind = 'equipment' AND is_active),
alloc AS (SELECT request_id, item_id, quantity, ts, part, off, 'allocate' AS kind, CAST(NULL AS BIGINT) AS ref
          FROM req WHERE action = 'allocate' AND item_id IN (SELECT item_id FROM items)),
ret AS (SELECT r.request_id, a.item_id, CAST(NULL AS INTEGER) AS quantity, r.ts, r.part, r.off, 'return' AS kind, r.ref
        FROM req r JOIN alloc a ON r.ref = a.request_id WHERE r.action = 'return'),
ev AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY ts, part, off) AS rn
       FROM (SELECT * FROM alloc UNION ALL SELECT * FROM ret)),
walk(item_id, rn, stock, open, request_id, kind, ok, units) AS (
  SELECT item_id, CAST(0 AS BIGINT), start_stock, CAST([] AS STRUCT(id BIGINT, q INTEGER)[]),
         CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST(NULL AS BOOLEAN), CAST(NULL AS INTEGER)
  FROM items
  UNION ALL
  SELECT e.item_id, e.rn,
    CASE WHEN e.kind = 'allocate' AND e.quantity >= 1 AND e.quantity <= w.stock THEN w.stock - e.quantity
         WHEN e.kind = 'return' AND len(list_filter(w.open, lambda s: s.id = e.ref)) > 0
           THEN w.stock + list_filter(w.open, lambda s: s.id = e.ref)[1].q
         ELSE w.stock END,
    CASE WHEN e.kind = 'allocate' AND e.quantity >= 1 AND e.quantity <= w.stock
           THEN list_append(w.open, {'id': e.request_id, 'q': e.quantity})
         WHEN e.kind = 'return' THEN list_filter(w.open, lambda s: s.id <> e.ref)
         ELSE w.open END,
    e.request_id, e.kind,
    CASE WHEN e.kind = 'allocate' THEN COALESCE(e.quantity >= 1 AND e.quantity <= w.stock, false)
         ELSE len(list_filter(w.open, lambda s: s.id = e.ref)) > 0 END,
    CASE WHEN e.kind = 'allocate' AND e.quantity >= 1 AND e.quantity <= w.stock THEN e.quantity
         WHEN e.kind = 'return' AND len(list_filter(w.open, lambda s: s.id = e.ref)) > 0
           THEN list_filter(w.open, lambda s: s.id = e.ref)[1].q END
  FROM walk w JOIN ev e ON e.item_id = w.item_id AND e.rn = w.rn + 1),
decided AS (SELECT * FROM walk WHERE rn > 0)"""

EQUIPMENT_ALLOCATION_SQL = f"""
WITH {_LEDGER_SQL}
SELECT r.request_id, r.item_id, r.user_id, r.quantity, COALESCE(d.ok, false) AS accepted,
  CASE WHEN d.request_id IS NULL THEN 'unknown_item'
       WHEN d.ok THEN NULL
       WHEN r.quantity IS NULL OR r.quantity < 1 THEN 'bad_quantity'
       ELSE 'insufficient_stock' END AS reason,
  CAST(d.stock AS INTEGER) AS stock_after
FROM req r LEFT JOIN decided d ON d.request_id = r.request_id
WHERE r.action = 'allocate'
"""

EQUIPMENT_RELEASE_SQL = f"""
WITH {_LEDGER_SQL}
SELECT r.request_id, r.ref AS allocation_request_id, d.item_id, a.user_id, d.units AS quantity,
       COALESCE(r.return_condition, 'Good') AS condition, d.units AS notices
FROM req r JOIN decided d ON d.request_id = r.request_id AND d.kind = 'return' AND d.ok
LEFT JOIN req a ON a.request_id = r.ref AND a.action = 'allocate'
"""

OUTSTANDING_ALLOCATIONS_SQL = f"""
WITH {_LEDGER_SQL},
acc AS (SELECT r.* FROM req r JOIN decided d ON d.request_id = r.request_id AND d.kind = 'allocate' AND d.ok
        WHERE r.ts <= TIMESTAMPTZ '2024-03-11 00:00:00+00'),
back AS (SELECT r.ref FROM req r JOIN decided d ON d.request_id = r.request_id AND d.kind = 'return' AND d.ok
         WHERE r.ts <= TIMESTAMPTZ '2024-03-11 00:00:00+00')
SELECT a.request_id, a.item_id, i.item_name, a.user_id, a.quantity, a.ts AS allocated_at
FROM acc a LEFT JOIN items i ON i.item_id = a.item_id
WHERE a.request_id NOT IN (SELECT ref FROM back)
"""

EQUIPMENT_STOCK_LEVELS_SQL = f"""
WITH {_LEDGER_SQL},
taken AS (SELECT item_id, request_id, units FROM decided WHERE kind = 'allocate' AND ok),
back AS (SELECT r.ref FROM req r JOIN decided d ON d.request_id = r.request_id AND d.kind = 'return' AND d.ok),
outstanding AS (SELECT item_id, SUM(units) AS u FROM taken WHERE request_id NOT IN (SELECT ref FROM back) GROUP BY item_id)
SELECT i.item_id, CAST(i.start_stock AS INTEGER) AS start_stock,
       CAST(i.start_stock - COALESCE(o.u, 0) AS INTEGER) AS final_stock, CAST(COALESCE(o.u, 0) AS INTEGER) AS allocated_units
FROM items i LEFT JOIN outstanding o ON o.item_id = i.item_id
"""

ALLOCATION_ITEM_LOOKUP_SQL = """
WITH msgs AS (SELECT DISTINCT topic, "partition", "offset", value FROM topic_messages WHERE topic = 'equipment-requests'),
req AS (SELECT CAST(json_extract(decode(value), '$.requestId') AS BIGINT) AS request_id,
               CAST(json_extract(decode(value), '$.itemId') AS BIGINT) AS item_id,
               json_extract_string(decode(value), '$.action') AS action FROM msgs)
SELECT r.request_id,
  CASE WHEN s.resource_id IS NOT NULL THEN {'id': s.resource_id, 'name': s.name, 'kind': s.kind, 'status': s.status}
       ELSE {'id': r.item_id, 'name': 'Unknown', 'kind': CAST(NULL AS VARCHAR), 'status': 'unknown'} END AS item
FROM req r LEFT JOIN resources s ON s.resource_id = r.item_id
WHERE r.action = 'allocate'
"""
