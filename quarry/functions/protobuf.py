"""proto3 payloads to typed columns and back, batch by batch over Arrow.

Spark's own ``from_protobuf``/``to_protobuf`` live in an optional package
that this deployment does not load, so messages are decoded with the
``protobuf`` runtime inside ``mapInArrow``: each task converts whole Arrow
batches, and the message class is built once per Python worker from a field
list (no generated code, no descriptor files).

A field list is a sequence of ``(name, number, kind)`` with kind one of
``string``, ``float``, ``double``, ``int32``, ``int64``, ``bool``.

proto3 leaves fields at their default (0, "", false) out of the encoding, so
an absent field decodes to its default, never to null. A payload that is not
a well-formed message of the declared shape -- broken wire format, invalid
UTF-8 in a string, or only fields the shape does not declare -- is
"undecodable": its fields are null and the status column is false. Further
fields beside declared ones are ignored, so senders may add some.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType, BooleanType, DoubleType, FloatType, IntegerType, LongType, StringType, StructField, StructType,
)

# Worker code below must not depend on this package being installed on the
# executors: ship this module's functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPARK_TYPES = {
    "string": StringType(), "float": FloatType(), "double": DoubleType(),
    "int32": IntegerType(), "int64": LongType(), "bool": BooleanType(),
}

_CLASSES: dict = {}


def _message_class(fields: tuple):
    """Build (once per process) a message class for the field list."""
    cls = _CLASSES.get(fields)
    if cls is not None:
        return cls
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    kinds = {
        "string": descriptor_pb2.FieldDescriptorProto.TYPE_STRING,
        "float": descriptor_pb2.FieldDescriptorProto.TYPE_FLOAT,
        "double": descriptor_pb2.FieldDescriptorProto.TYPE_DOUBLE,
        "int32": descriptor_pb2.FieldDescriptorProto.TYPE_INT32,
        "int64": descriptor_pb2.FieldDescriptorProto.TYPE_INT64,
        "bool": descriptor_pb2.FieldDescriptorProto.TYPE_BOOL,
    }
    proto = descriptor_pb2.FileDescriptorProto(name="payload.proto", package="payload", syntax="proto3")
    msg = proto.message_type.add(name="Payload")
    for name, number, kind in fields:
        msg.field.add(name=name, number=number, type=kinds[kind],
                      label=descriptor_pb2.FieldDescriptorProto.LABEL_OPTIONAL)
    pool = descriptor_pool.DescriptorPool()
    pool.Add(proto)
    cls = message_factory.GetMessageClass(pool.FindMessageTypeByName("payload.Payload"))
    _CLASSES[fields] = cls
    return cls


def decoded_schema(df: DataFrame, fields: Sequence[tuple[str, int, str]], status: str) -> StructType:
    out = list(df.schema.fields)
    out += [StructField(name, _SPARK_TYPES[kind], True) for name, _, kind in fields]
    out.append(StructField(status, BooleanType(), False))
    return StructType(out)


def _decode_batches(batches, fields: tuple, col: str, arrow_schema):
    import pyarrow as pa
    from google.protobuf import unknown_fields

    cls = _message_class(fields)
    names = [f[0] for f in fields]
    for batch in batches:
        values = batch.column(batch.schema.get_field_index(col)).to_pylist()
        rows = []
        for raw in values:
            row = None
            if raw is not None:
                msg = cls()
                try:
                    msg.ParseFromString(raw)
                    row = [getattr(msg, n) for n in names]
                    # a value other than its default shows that a declared field is there
                    if not any(row) and len(unknown_fields.UnknownFieldSet(msg)) and not msg.ListFields():
                        row = None
                except Exception:
                    row = None
            rows.append(row)
        ok = [row is not None for row in rows]
        arrays = list(batch.columns)
        first = len(arrays)
        for i in range(len(names)):
            arrays.append(pa.array([row and row[i] for row in rows], type=arrow_schema.field(first + i).type))
        arrays.append(pa.array(ok, type=pa.bool_()))
        yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def decode(df: DataFrame, fields: Sequence[tuple[str, int, str]], col: str = "value",
           status: str = "decoded") -> DataFrame:
    """Append the payload's fields and a boolean ``status`` column to ``df``.

    Every input column passes through, so project ``df`` down to what the
    caller needs before decoding.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    spec = tuple((n, int(num), k) for n, num, k in fields)
    schema = decoded_schema(df, spec, status)
    arrow_schema = to_arrow_schema(schema)

    def run(batches):
        return _decode_batches(batches, spec, col, arrow_schema)

    return df.mapInArrow(run, schema)


def _encode_batches(batches, fields: tuple, out: str, arrow_schema):
    import pyarrow as pa

    cls = _message_class(fields)
    names = [f[0] for f in fields]
    for batch in batches:
        data = {n: batch.column(batch.schema.get_field_index(n)).to_pylist() for n in names}
        encoded = []
        for i in range(batch.num_rows):
            msg = cls()
            for n in names:
                v = data[n][i]
                if v is not None:
                    setattr(msg, n, v)
            encoded.append(msg.SerializeToString(deterministic=True))
        arrays = list(batch.columns) + [pa.array(encoded, type=pa.binary())]
        yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def encode(df: DataFrame, fields: Sequence[tuple[str, int, str]], out: str = "value") -> DataFrame:
    """Append ``out``: the canonical proto3 encoding of the named columns
    (fields in number order, defaults left out). Nulls encode as defaults."""
    from pyspark.sql.pandas.types import to_arrow_schema

    spec = tuple((n, int(num), k) for n, num, k in fields)
    schema = StructType(list(df.schema.fields) + [StructField(out, BinaryType(), False)])
    arrow_schema = to_arrow_schema(schema)

    def run(batches):
        return _encode_batches(batches, spec, out, arrow_schema)

    return df.mapInArrow(run, schema)
