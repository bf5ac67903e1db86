"""Change-capture messages: decoding, routing and movement payloads.

Messages are JSON envelopes with ``type``, ``table`` and ``data`` members as
a binlog-to-JSON daemon writes them.  Only inserts of a non-empty row are
routed; other operation types and empty payloads are dropped on purpose;
messages that cannot be routed are quarantined with a reason.

Payloads are parsed once into Spark's ``VARIANT`` type, which keeps decimal
numbers digit for digit (``12345678901234567.89`` stays exact), unlike
``from_json`` or ``get_json_object``, which pass numbers through a double.
Numbers with an exponent or over 38 digits are kept as text.  Re-serialised
payloads therefore equal the original as JSON values: member order and
``\\uXXXX`` escapes may differ, numbers and text do not.  Of a member name
that an object repeats, the last value counts.

Every operator is row-local: no shuffle, no state across messages.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockchain.functions.once import evaluate_once
from stockchain.functions.timeparse import movement_month, month_text

KEY_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_ts"]

INSERT = "insert"
MOVEMENT_TABLE = "material_quantity"
STOCK_TABLE = "material_stock"
DEFAULT_PREFIX = "out_"

BAD_JSON = "bad_json"
NO_TABLE = "no_table"
BAD_ID = "bad_id"
BAD_ITEM = "bad_item"
BAD_QUANTITY = "bad_quantity"
BAD_DATETIME = "bad_datetime"

# A JSON object starts with '{' after optional JSON white space.
_OBJECT_START = r"^[ \t\n\r]*\{"
# Number texts that a parsed value does not keep digit for digit: with an
# exponent, or longer than a decimal.
_INEXACT = r"[:,\[ \t\n\r]-?(?:[0-9][0-9.]*+[eE]|[0-9.]{38})"
# What stands before the next number of a JSON text ($1: everything but
# numbers, strings whole), and that number ($2).
_NEXT_NUMBER = (r'\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
                r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=[\s,\]}])")
_REPEATED_NAMES = "spark.sql.variant.allowDuplicateKeys"
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _member(variant: Column, name: str) -> Column:
    return F.variant_get(variant, f"$.{name}", "variant")


def _kind(variant: Column) -> Column:
    """Type name of a variant value (``STRING``, ``BIGINT``, ``OBJECT<...>``, ``VOID``...)."""
    return F.schema_of_variant(variant)


def _as_string(member: Column) -> Column:
    """A member variant as text when it is a JSON string, else null."""
    return F.when(_kind(member) == "STRING", F.variant_get(member, "$", "string"))


def _as_number(member: Column) -> Column:
    """A member variant that is a number, or a string holding a decimal number, as a double; else null."""
    kind, text = _kind(member), F.variant_get(member, "$", "string")
    return (F.when(kind.rlike(_NUMBER_PATTERN), F.try_variant_get(member, "$", "double"))
            .when((kind == "STRING") & text.rlike(_DECIMAL_TEXT), text.cast("double")))


def _integral_id(member: Column) -> Column:
    """A member variant that is an integral number as a long; else null."""
    number, exact = F.try_variant_get(member, "$", "bigint"), F.try_variant_get(member, "$", "decimal(38,9)")
    return F.when(_kind(member).rlike(_NUMBER_PATTERN) & (number.cast("decimal(38,9)") == exact), number)


def _as_json(member: Column) -> Column:
    """A member variant as JSON text; null when absent or JSON null."""
    return F.when(member.isNotNull() & ~F.is_variant_null(member), F.to_json(member))


def _with_members(df: DataFrame, variant: str, names: list[str]) -> DataFrame:
    """Add ``_m_<name>``, each member of the variant column as a variant.

    Members are extracted once into their own columns so that the typed
    expressions built on them do not repeat the extraction (nor the parse
    of the message) in the generated code.
    """
    return df.withColumns({f"_m_{n}": _member(F.col(variant), n) for n in names})


@contextmanager
def _repeated_names_allowed(spark: SparkSession):
    """Expressions analysed inside parse objects that repeat a member name (the last one counts)."""
    before = spark.conf.get(_REPEATED_NAMES, None)
    spark.conf.set(_REPEATED_NAMES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_REPEATED_NAMES)
        else:
            spark.conf.set(_REPEATED_NAMES, before)


def parse_envelopes(envelopes: DataFrame, members: Sequence[str] = ("data",)) -> DataFrame:
    """Add ``message``, the message's fields, computed once per row: ``parsed``
    (the value is one JSON object and nothing else), ``op_type`` and
    ``source_table`` (the string members ``type`` and ``table``) and the JSON
    text of each of ``members`` (null when absent or JSON null).

    The parser stops at the end of the first JSON value.  So the message is
    read as the first of two elements of an array, and only counts when the
    second one is the mark set behind it, which no message can know.

    Numbers that a parsed value would round are read as strings that begin
    with the mark, and written back as the digits they were.
    """
    mark = uuid.uuid4().hex
    value = F.col("value")
    rounds = F.coalesce(value.rlike(_INEXACT), F.lit(False))
    text = F.when(rounds, F.regexp_replace(value, _NEXT_NUMBER, f'$1"{mark}$2"')).otherwise(value)
    pair = F.when(value.rlike(_OBJECT_START), F.concat(F.lit("["), text, F.lit(f', "{mark}"]')))
    with _repeated_names_allowed(envelopes.sparkSession):
        read = evaluate_once(envelopes, F.struct(F.try_parse_json(pair).alias("pair"), rounds.alias("rounds")), "_read")
    alone = F.coalesce(F.try_variant_get("_read.pair", "$[1]", "string") == mark, F.lit(False))
    taken = {name: F.when(alone, F.variant_get("_read.pair", f"$[0].{name}", "variant"))
             for name in ("type", "table", *members)}
    read = read.withColumns({f"_m_{name}": member for name, member in taken.items()})

    def text_member(name: str) -> Column:
        found = _as_string(F.col(f"_m_{name}"))
        return F.when(~found.startswith(mark), found)

    def json_member(name: str) -> Column:
        found = _as_json(F.col(f"_m_{name}"))
        return F.when(F.col("_read.rounds"), F.regexp_replace(found, f'"{mark}([^"]*)"', "$1")).otherwise(found)

    message = F.struct(alone.alias("parsed"), text_member("type").alias("op_type"),
                       text_member("table").alias("source_table"), *[json_member(name).alias(name) for name in members])
    # Filters on these fields then read them instead of taking them from the message again.
    return (evaluate_once(read.select(*envelopes.columns, message.alias("_message")), F.col("_message"), "message")
            .drop("_message"))


def cdc_decode(envelopes: DataFrame, members: Sequence[str] = ("data",)) -> DataFrame:
    """Split each message into operation type, source table and payload.

    Columns: ``kafka_partition, kafka_offset, kafka_ts, parsed, op_type,
    source_table, data``.  ``op_type`` and ``source_table`` are the string
    members ``type`` and ``table`` (null when absent or not strings);
    ``data`` is the ``data`` member as JSON text (null when absent or JSON
    null), its numbers digit for digit.  Other ``members`` may be asked for.
    """
    return parse_envelopes(envelopes, members).select(*KEY_COLUMNS, "message.*")


def _non_empty_object(json_text: Column) -> Column:
    # ``to_json`` writes objects without white space, so ``{}`` is the empty one.
    return json_text.startswith("{") & (json_text != "{}")


def _is_insert() -> Column:
    return (F.col("op_type") == INSERT) & F.coalesce(_non_empty_object(F.col("data")), F.lit(False))


def cdc_insert_filter(decoded: DataFrame) -> DataFrame:
    """Messages that insert a non-empty row (type exactly ``insert``).

    Columns as ``cdc_decode`` without ``parsed``.  Re-sent messages stay as
    separate rows.
    """
    return (decoded.where(F.col("parsed") & _is_insert())
            .select(*KEY_COLUMNS, "op_type", "source_table", "data"))


def cdc_topic_route(inserts: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Address each inserted row to ``prefix + source_table`` with the payload
    alone as the message: ``kafka_partition, kafka_offset, kafka_ts, topic,
    value``.  Inserts without a table are left to ``cdc_rejects``."""
    return (inserts.where(F.col("source_table").isNotNull())
            .select(*KEY_COLUMNS, F.concat(F.lit(prefix), F.col("source_table")).alias("topic"),
                    F.col("data").alias("value")))


def cdc_rejects(envelopes: DataFrame) -> DataFrame:
    """Messages that cannot be routed, with a reason:
    ``kafka_partition, kafka_offset, reason, value``.

    ``bad_json`` when the value is not a JSON object; ``no_table`` for an
    insert of a non-empty row without a string ``table`` member.  Other
    types and empty payloads are dropped on purpose and are not rejects.
    """
    return (route_messages(envelopes).where(F.col("reason").isNotNull())
            .select("kafka_partition", "kafka_offset", "reason", "value"))


def route_messages(envelopes: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Route every message in one pass: ``kafka_partition, kafka_offset,
    kafka_ts, msg_key, topic, value, reason``.

    Routed messages have a topic and a null reason; rejected ones have a
    reason, a null topic and their raw value; dropped ones do not appear.
    """
    fields = parse_envelopes(envelopes)
    table, data = F.col("message.source_table"), F.col("message.data")
    insert = (F.col("message.op_type") == INSERT) & F.coalesce(_non_empty_object(data), F.lit(False))
    reason = F.when(~F.col("message.parsed"), F.lit(BAD_JSON)).when(insert & table.isNull(), F.lit(NO_TABLE))
    routed = insert & table.isNotNull()
    decision = F.struct(F.when(routed, F.concat(F.lit(prefix), table)).alias("topic"),
                        F.when(routed, data).otherwise(F.col("value")).alias("value"),
                        reason.alias("reason"))
    return (fields.select(*KEY_COLUMNS, "msg_key", decision.alias("_route"))
            .select(*KEY_COLUMNS, "msg_key", "_route.topic", "_route.value", "_route.reason")
            .where(F.col("topic").isNotNull() | F.col("reason").isNotNull()))


_PAYLOAD_MEMBERS = ["id", "item_cd", "item_desc", "insert_datetime", "quantity"]


def _decoded_movement() -> dict[str, Column]:
    """Typed movement fields from the ``_m_*`` member columns of a payload."""
    quantity = _as_number(F.col("_m_quantity"))
    desc_member = F.col("_m_item_desc")
    item_desc = F.coalesce(_as_string(desc_member), _as_json(desc_member))
    return {"id": _integral_id(F.col("_m_id")), "item_cd": _as_string(F.col("_m_item_cd")), "item_desc": item_desc,
            "insert_datetime": _as_string(F.col("_m_insert_datetime")), "quantity": quantity}


def _movement_reason() -> Column:
    return (F.when(F.col("id").isNull(), F.lit(BAD_ID))
            .when(F.coalesce(F.length("item_cd"), F.lit(0)) == 0, F.lit(BAD_ITEM))
            .when(F.col("quantity").isNull(), F.lit(BAD_QUANTITY))
            .when(F.col("month").isNull(), F.lit(BAD_DATETIME)))


def decode_movements(routed: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Decode movement payloads of routed messages, valid or not.

    Keeps rows whose topic is ``prefix + material_quantity`` and adds
    ``id, item_cd, item_desc, insert_datetime, month, insert_month,
    quantity`` and ``reason`` (null when valid; else the first failing of
    ``bad_id``, ``bad_item``, ``bad_quantity``, ``bad_datetime``).
    """
    movements = routed.where(F.col("topic") == F.lit(prefix + MOVEMENT_TABLE))
    parsed = evaluate_once(movements, F.try_parse_json(F.col("value")), "_payload")
    typed = _with_members(parsed, "_payload", _PAYLOAD_MEMBERS).withColumns(_decoded_movement())
    with_month = typed.withColumn("month", movement_month(F.col("insert_datetime")))
    return (with_month.withColumn("reason", _movement_reason())
            .withColumn("insert_month", month_text(F.col("month")))
            .drop("_payload", *[f"_m_{n}" for n in _PAYLOAD_MEMBERS]))


MOVEMENT_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_ts", "id", "item_cd", "item_desc",
                    "insert_datetime", "insert_month", "quantity"]


def movement_decode(routed: DataFrame, prefix: str = DEFAULT_PREFIX) -> tuple[DataFrame, DataFrame]:
    """Typed movement rows and rejected payloads from routed messages.

    Returns ``(movements, rejects)``: ``movements`` holds one row per valid
    message (re-sent messages give one row each) in ``MOVEMENT_COLUMNS``;
    ``rejects`` holds ``kafka_partition, kafka_offset, reason, value``.
    """
    decoded = decode_movements(routed, prefix)
    valid = decoded.where(F.col("reason").isNull()).select(*MOVEMENT_COLUMNS)
    rejects = decoded.where(F.col("reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", "reason", "value")
    return valid, rejects


def movement_changes(envelopes: DataFrame) -> DataFrame:
    """What the messages of the movement table change, with their position:
    ``kafka_partition, kafka_offset, kafka_ts, id, item_cd, month, quantity, deleted``.

    Unlike the history, this counts updates, deletes and bootstrap loads too.
    A delete needs an integral ``id``, the others a valid movement.  An update
    that gives a movement another id also deletes the old one.
    """
    rows = cdc_decode(envelopes, ["data", "old"]).where(
        (F.col("source_table") == MOVEMENT_TABLE) & F.col("op_type").isin(INSERT, "update", "delete", "bootstrap-insert"))
    decoded = evaluate_once(decode_movements(rows.withColumns({"topic": F.lit(MOVEMENT_TABLE), "value": F.col("data")}), ""),
                            F.try_parse_json("old"), "_old")
    before, deleted = _integral_id(_member(F.col("_old"), "id")), F.col("op_type") == "delete"
    values = {"item_cd": "string", "month": "date", "quantity": "double"}
    changes = F.array(
        F.struct("id", *[F.when(~deleted, F.col(name)).alias(name) for name in values], deleted.alias("deleted")),
        F.struct(F.when((F.col("op_type") == "update") & (before != F.col("id")), before).alias("id"),
                 *[F.lit(None).cast(kind).alias(name) for name, kind in values.items()], F.lit(True).alias("deleted")))
    return (decoded.where(F.col("id").isNotNull() & (deleted | F.col("reason").isNull()))
            .select(*KEY_COLUMNS, F.inline(changes)).where(F.col("id").isNotNull()))


def stock_changes(envelopes: DataFrame, kinds: Sequence[str] = ("insert", "update", "delete", "bootstrap-insert")
                  ) -> DataFrame:
    """What the messages of the stock table change, with their position:
    ``kafka_partition, kafka_offset, kafka_ts, item_cd, current_stock, deleted``.

    Counted are messages of ``kinds`` with a non-empty string ``item_cd``.
    ``current_stock`` is null unless it is a number or a string that holds a
    decimal number.  An update that renames an item also deletes the old code.
    """
    decoded = cdc_decode(envelopes, ["data", "old"]).where(
        (F.col("source_table") == STOCK_TABLE) & F.col("op_type").isin(*kinds))
    parsed = evaluate_once(decoded, F.struct(F.try_parse_json("data").alias("data"), F.try_parse_json("old").alias("old")),
                           "_row")
    item, before = (_as_string(_member(F.col(f"_row.{side}"), "item_cd")) for side in ("data", "old"))
    stock = _as_number(_member(F.col("_row.data"), "current_stock"))
    deleted = F.col("op_type") == "delete"
    changes = F.array(
        F.struct(item.alias("item_cd"), F.when(~deleted, stock).alias("current_stock"), deleted.alias("deleted")),
        F.struct(F.when((F.col("op_type") == "update") & (before != item), before).alias("item_cd"),
                 F.lit(None).cast("double").alias("current_stock"), F.lit(True).alias("deleted")))
    return (parsed.where(F.length(item) > 0).select(*KEY_COLUMNS, F.inline(changes))
            .where(F.length("item_cd") > 0))
