"""Parsing of delivered web-shop order documents.

Numbers in a payload are put in quotes before it is parsed into Spark's
semi-structured VARIANT, so that an id or an amount keeps the text in which it
was sent. The ``detail`` member is then taken apart by the declared document
schema, field by field: a member of an unexpected type becomes NULL on its own
and never invalidates the document. A payload that is not one JSON object with an
object ``detail`` is marked invalid and kept for quarantine instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesladder.sources.schemas import ORDER_DETAIL

END_MARK = "end of payload"
DELIVERY_COLUMNS = ["msg_seq", "received_at", "market_code", "target_order_id", "payload"]

# What lies before the next number (strings as a whole), and the number. A malformed number is cut in two and stays invalid.
_NEXT_NUMBER = r'''\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)'''


def parsed_payload(payload: Column) -> Column:
    """The payload parsed as the only element of a JSON array (NULL when it is not valid JSON), numbers as text.

    The payload is followed by a marker as the array's last element, so text or a
    second value behind it is a parse error or moves the marker, and only a
    payload that is exactly one JSON value passes.
    """
    quoted = F.regexp_replace(payload, F.lit(_NEXT_NUMBER), F.lit('$1"$2"'))
    return F.try_parse_json(F.concat(F.lit("["), quoted, F.lit(f',"{END_MARK}"]')))


def _untyped(kind: T.DataType) -> str:
    """The structure of a type with every scalar left as it was sent."""
    if isinstance(kind, T.StructType):
        return f"struct<{','.join(f'{f.name}:{_untyped(f.dataType)}' for f in kind.fields)}>"
    return f"array<{_untyped(kind.elementType)}>" if isinstance(kind, T.ArrayType) else "variant"


def _typed(value: Column, kind: T.DataType) -> Column:
    """Scalars of a declared type; NULL where a boolean, an object or an array stands, or text that holds no such number.

    An amount with more decimal places than its type is rounded; a whole number may be written as ``7.0``.
    """
    if isinstance(kind, T.StructType):
        return F.when(value.isNotNull(), F.struct(*[_typed(value[f.name], f.dataType).alias(f.name) for f in kind.fields]))
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda x: _typed(x, kind.elementType))
    text = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    if isinstance(kind, T.IntegerType):
        number = text.try_cast("decimal(38,10)")
        return F.when(number == F.floor(number), number.try_cast("int"))
    return text.try_cast(kind)


def detail_of(parsed: Column) -> Column:
    """The typed ``detail`` struct of a parsed payload; NULL unless it is one object with an object ``detail``."""
    marked = F.try_variant_get(parsed, "$[1]", "string") == F.lit(END_MARK)
    single = marked & F.try_variant_get(parsed, "$[2]", "variant").isNull()
    return F.when(single, F.try_variant_get(parsed, "$[0].detail", _untyped(ORDER_DETAIL)))


def with_parsed(deliveries: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``doc`` (typed detail) and ``valid`` to each delivery row; nothing is dropped.

    A JSON object may repeat a member, whose last value then counts. Spark accepts that by a session setting only.
    """
    deliveries.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = deliveries.withColumn("_parsed", parsed_payload(F.col(payload)))
    return (
        parsed.withColumn("_detail", detail_of(F.col("_parsed")))
        .withColumn("doc", _typed(F.col("_detail"), ORDER_DETAIL))
        .drop("_parsed", "_detail")
        .withColumn("valid", F.col("doc").isNotNull())
    )


def _count(arr: Column) -> Column:
    return F.coalesce(F.size(arr), F.lit(0)).cast("int")


def parse_orders(deliveries: DataFrame) -> DataFrame:
    """One row per delivery: ``valid`` and the typed header fields; all NULL for an invalid payload.

    Absent or null arrays count as empty in the three counts.
    """
    p = with_parsed(deliveries)
    d = F.col("doc")
    valid = F.col("valid")

    def v(c: Column) -> Column:
        return F.when(valid, c)

    return p.select(
        "msg_seq", "valid",
        d["id"].alias("order_id"), d["name"].alias("order_name"), d["currency"].alias("currency"),
        d["created_at"].alias("created_at"), d["financial_status"].alias("financial_status"),
        d["gateway"].alias("gateway"), d["subtotal_price"].alias("subtotal_price"), d["total_tax"].alias("total_tax"),
        d["customer"]["id"].alias("customer_id"),
        v(_count(d["line_items"])).alias("line_count"),
        v(_count(d["shipping_lines"])).alias("shipping_count"),
        v(_count(d["discount_codes"])).alias("discount_code_count"),
    )


def invalid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries whose payload is not a valid document, all five columns unchanged.

    The rows are kept by a generator over a one-element array rather than a
    filter: the optimizer would push a filter below the parse and parse each
    payload twice.
    """
    p = with_parsed(deliveries)
    row = F.struct(*[F.col(c) for c in DELIVERY_COLUMNS])
    return p.select(F.inline(F.filter(F.array(row), lambda _: F.col("doc").isNull())))


def valid_documents(deliveries: DataFrame) -> DataFrame:
    """Valid deliveries with their typed ``doc``; redeliveries stay separate rows.

    Invalid rows are dropped by exploding a one-element array of the parsed
    document with NULLs filtered out, so each payload is parsed exactly once
    (a filter on validity would be pushed below the parse and repeat it).
    """
    p = with_parsed(deliveries)
    others = [c for c in p.columns if c not in ("payload", "valid", "doc")]
    return p.select(*others, F.explode(F.filter(F.array(F.col("doc")), lambda d: d.isNotNull())).alias("doc"))
