"""Reading values in Avro binary encoding with column expressions.

A schema's JSON text is turned into a sequence of reads.  Each read is an
expression over the payload and the position where the value before it ended,
so a payload is decoded inside the JVM, in one pass.

Supported are all types but arrays and maps, and unions of null with one other
type.  A schema with anything else is refused before data are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geonest.functions.json import computed_once

SQL_TYPES = {
    "int": "int", "long": "bigint", "string": "string", "bytes": "binary", "boolean": "boolean",
    "float": "float", "double": "double", "enum": "string", "fixed": "binary",
}
LOGICAL = {"timestamp-micros": ("timestamp", F.timestamp_micros), "timestamp-millis": ("timestamp", F.timestamp_millis), "date": ("date", F.date_from_unix_date)}


def kind_of(schema) -> str:
    if isinstance(schema, list):
        return "union"
    return schema["type"] if isinstance(schema, dict) else schema


def nullable_part(union: list) -> tuple[int, object]:
    """The place of null in a union, and the union's other type."""
    others = [s for s in union if s != "null"]
    if len(union) != 2 or len(others) != 1:
        raise ValueError(f"only unions of null and one other type can be read, not {union}")
    return union.index("null"), others[0]


def sql_type(schema) -> str:
    """The Spark type of a schema's values, as DDL."""
    kind = kind_of(schema)
    if kind == "union":
        return sql_type(nullable_part(schema)[1])
    if kind == "record":
        return "struct<" + ",".join(f"`{f['name']}`:{sql_type(f['type'])}" for f in schema["fields"]) + ">"
    if isinstance(schema, dict) and schema.get("logicalType") in LOGICAL:
        return LOGICAL[schema["logicalType"]][0]
    if kind not in SQL_TYPES:
        raise ValueError(f"values of type {kind} can't be read")
    return SQL_TYPES[kind]


# Expressions are nested one in another for each value read, and Spark resolves only so many levels.
FIELDS_AT_ONCE = 4


def let(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


class PayloadReader:
    """Expressions that read values from a binary column.

    Each takes the position of the first byte (from 1) and gives a struct of the
    ``value`` and the ``end``, where the next value begins.  A position is null
    where there is nothing to read: in another branch of a union, or after a
    value that is cut off or not valid.
    """

    def __init__(self, payload: Column):
        self.payload = payload

    @staticmethod
    def _found(value: Column, end: Column) -> Column:
        return F.struct(value.alias("value"), end.alias("end"))

    def _within(self, end: Column) -> Column:
        return F.when(end <= F.octet_length(self.payload) + 1, end)

    def _byte(self, at: Column) -> Column:
        return F.ascii(F.decode(F.substring(self.payload, at, F.lit(1)), "ISO-8859-1")).cast("bigint")

    def _whole(self, at: Column) -> Column:
        """A number of variable length: seven bits a byte, the lowest first, and the sign in the lowest bit."""
        start = F.struct(F.lit(0).cast("bigint").alias("bits"), F.lit(0).alias("n"), F.lit(True).alias("more"))

        def add(found: Column, i: Column) -> Column:
            def with_byte(byte: Column) -> Column:
                bits = found.bits.bitwiseOR(F.call_function("shiftleft", byte.bitwiseAND(F.lit(127)), i * 7))
                return F.struct(bits.alias("bits"), (i + 1).alias("n"), (byte >= 128).alias("more"))

            return F.when(found.more, let(self._byte(at + i), with_byte)).otherwise(found)

        def result(read: Column) -> Column:
            value = F.shiftrightunsigned(read.bits, 1).bitwiseXOR(-read.bits.bitwiseAND(F.lit(1)))
            return self._found(value, self._within(F.when(~read.more, at + read.n)))

        return let(F.when(at.isNotNull(), F.aggregate(F.sequence(F.lit(0), F.lit(9)), start, add)), result)

    def _real(self, at: Column, size: int) -> Column:
        """A floating-point number of 4 or 8 bytes, put together from its sign, exponent and fraction."""
        fraction, middle = (52, 1023) if size == 8 else (23, 127)
        top = 2 * middle + 1

        def value(bits: Column) -> Column:
            exponent = F.shiftright(bits, fraction).bitwiseAND(F.lit(top))
            part = bits.bitwiseAND(F.lit((1 << fraction) - 1)) / F.lit(float(1 << fraction))
            size_of = F.when(exponent == 0, part * F.pow(F.lit(2.0), F.lit(1.0 - middle))).otherwise((part + 1) * F.pow(F.lit(2.0), exponent - middle))
            size_of = F.when(exponent == top, F.when(part == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan")))).otherwise(size_of)
            return F.when(F.shiftright(bits, 8 * size - 1).bitwiseAND(F.lit(1)) == 1, -size_of).otherwise(size_of)

        bits = F.lit(0).cast("bigint")
        for i in range(size):
            bits = bits.bitwiseOR(F.shiftleft(self._byte(at + i), 8 * i))
        return self._found(let(bits, value).cast("float" if size == 4 else "double"), self._within(at + size))

    def _bytes(self, length: Column, at: Column, is_text: bool) -> Column:
        value = F.substring(self.payload, at.cast("int"), length.cast("int"))
        end = self._within(F.when(length >= 0, at + length))
        if not is_text:
            return self._found(value, end)
        return let(F.try_validate_utf8(value.cast("string")), lambda text: self._found(text, F.when(text.isNotNull(), end)))

    def _fields(self, fields: list[dict], at: Column, values: tuple[Column, ...] = ()) -> Column:
        """The fields of a record from the one on that comes after ``values``."""
        if len(values) == len(fields):
            named = [v.alias(f["name"]) for v, f in zip(values, fields)]
            return self._found(F.when(at.isNotNull(), F.struct(*named)), at)
        return let(self.read(fields[len(values)]["type"], at), lambda found: self._fields(fields, found["end"], (*values, found["value"])))

    def read(self, schema, at: Column) -> Column:
        kind = kind_of(schema)
        if kind == "union":
            null_at, other = nullable_part(schema)

            def branch(found: Column) -> Column:
                own = self.read(other, F.when(found["value"] == 1 - null_at, found["end"]))
                return let(own, lambda own: self._found(own["value"], F.when(found["value"] == null_at, found["end"]).otherwise(own["end"])))

            return let(self._whole(at), branch)
        if kind == "record":
            return self._fields(schema["fields"], at)
        if kind == "fixed":
            return self._bytes(F.lit(schema["size"]), at, False)
        if kind in ("string", "bytes"):
            return let(self._whole(at), lambda length: self._bytes(length["value"], length["end"], kind == "string"))
        if kind == "boolean":
            return self._found(self._byte(at) == 1, self._within(at + 1))
        if kind in ("float", "double"):
            return self._real(at, 4 if kind == "float" else 8)
        if kind not in SQL_TYPES:
            raise ValueError(f"values of type {kind} can't be read")

        def typed(found: Column) -> Column:
            value = found["value"]
            if kind == "enum":
                value = F.get(F.array(*map(F.lit, schema["symbols"])), value.try_cast("int"))
            elif isinstance(schema, dict) and schema.get("logicalType") in LOGICAL:
                value = LOGICAL[schema["logicalType"]][1](value.cast("int") if schema["logicalType"] == "date" else value)
            else:
                value = value.try_cast(SQL_TYPES[kind])
            return self._found(value, F.when(value.isNotNull(), found["end"]))

        return let(self._whole(at), typed)


def default_of(field: dict) -> Column:
    """The value of a field that the writer's schema doesn't have; null without a default."""
    value = field.get("default")
    if isinstance(value, (dict, list)):
        raise ValueError(f"the default of {field['name']} must be a single value")
    return F.lit(value).cast(sql_type(field["type"]))


def decode(rows: DataFrame, payload: str, start: int, writer: dict, reader: dict) -> tuple[DataFrame, Column, list[Column]]:
    """Read ``payload`` from byte ``start`` with the schema of its writer, as the fields of ``reader``.

    Returns the frame to select from, whether the payload was read to its end,
    and the columns: fields by name, widened to the reader's types, defaults for
    those that the writer lacks.  They mean something only if it was.
    """
    own, at, known = PayloadReader(F.col(payload)), F.lit(start), {}
    for i in range(0, len(writer["fields"]), FIELDS_AT_ONCE):
        fields, name = writer["fields"][i : i + FIELDS_AT_ONCE], f"_fields{i}"
        rows = computed_once(rows.withColumn(name, own.read({"type": "record", "fields": fields}, at)))
        at = F.col(name)["end"]
        known |= {f["name"]: F.col(name)["value"][f["name"]] for f in fields}
    columns = [(known[f["name"]].cast(sql_type(f["type"])) if f["name"] in known else default_of(f)).alias(f["name"]) for f in reader["fields"]]
    return rows, F.coalesce(at == F.octet_length(payload) + 1, F.lit(False)), columns
