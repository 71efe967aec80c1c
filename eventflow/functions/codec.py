"""The behaviour-event codec: strict JSON decode with reasons, and compact encode.

A record value is a valid event when it is UTF-8 text of exactly one JSON
object whose known fields have their declared JSON types:

* ``userId``, ``itemId``: JSON integers within the 32-bit range,
* ``ts``: a JSON integer (epoch milliseconds),
* ``category``, ``clientIp``, ``action``: JSON strings.

Absent fields and JSON ``null`` give SQL NULL; unknown fields (including
``UserId``, as names match exactly) are ignored, whatever they hold and however
often they occur; of a repeated known field the last value counts.  Everything
is evaluated in the JVM: the value is parsed once, each known field into a
VARIANT that keeps its JSON type, and other fields are skipped.

JSON parsers stop after the first value, so ``{"ts":1}x`` or two objects in a
row would pass.  The text is therefore parsed as the first element of an array
whose second and last element holds a hash of the text: whatever follows the
object either breaks the parse or leaves that mark out of its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON field name -> (output column, SQL type) of a behaviour event.
EVENT_FIELDS = {
    "userId": ("user_id", "int"),
    "itemId": ("item_id", "int"),
    "category": ("category", "string"),
    "clientIp": ("client_ip", "string"),
    "action": ("action", "string"),
    "ts": ("ts", "bigint"),
}

EVENT_COLUMNS = [out for out, _ in EVENT_FIELDS.values()]

# Quarantine reasons.
REASON_NULL = "null"
REASON_MALFORMED = "malformed"
REASON_TYPE = "type"

_PARSED = "_ev_parsed"
_EVENT = "_ev_event"
_REASON = "_ev_reason"

_PARSED_TYPE = "array<struct<" + ",".join(f"{field}:variant" for field in EVENT_FIELDS) + ",_mark:string>>"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _field_type(field: str) -> Column:
    # NULL when the field is absent, 'VOID' for JSON null, else e.g. 'BIGINT'.
    return F.schema_of_variant(F.col(_EVENT)[field])


def _field_value(field: str, sql_type: str) -> Column:
    return F.try_variant_get(F.col(_EVENT)[field], "$", sql_type)


def _field_ok(field: str, sql_type: str) -> Column:
    """Whether a field's JSON type is allowed, from the precomputed type and value columns."""
    t = F.col(f"_t_{field}")
    absent_or_null = t.isNull() | (t == F.lit("VOID"))
    if sql_type == "string":
        return absent_or_null | (t == F.lit("STRING"))
    if sql_type == "bigint":
        return absent_or_null | (t == F.lit("BIGINT"))
    # 32-bit integer: a JSON integer whose value fits an INT.
    return absent_or_null | ((t == F.lit("BIGINT")) & F.col(f"_v_{field}").isNotNull())


def with_decoded_event(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the decoded event columns and ``reason`` (NULL for a valid event).

    Event columns are NULL for invalid records.  The raw value column is kept.
    The value is parsed once; each field's JSON type and typed value are then
    read once into columns, and the reason is derived from those.
    """
    text = F.col(value_col).cast("string")
    is_object_text = F.is_valid_utf8(text) & text.rlike(r"^[ \t\r\n]*\{")
    mark = F.hex(F.xxhash64(value_col))
    marked = F.concat(F.lit("["), text, F.lit(',{"_mark":"'), mark, F.lit('"}]'))
    staged = df.withColumn(_PARSED, F.when(is_object_text, F.from_json(marked, _PARSED_TYPE, _STRICT)))
    one_value = (F.size(_PARSED) == 2) & (F.get(_PARSED, 1)["_mark"] == mark)
    staged = staged.withColumn(_EVENT, F.when(one_value, F.get(_PARSED, 0)))
    staged = staged.select(
        "*",
        *[_field_type(field).alias(f"_t_{field}") for field in EVENT_FIELDS],
        *[_field_value(field, sql_type).alias(f"_v_{field}") for field, (_, sql_type) in EVENT_FIELDS.items()])
    types_ok = None
    for field, (_, sql_type) in EVENT_FIELDS.items():
        ok = _field_ok(field, sql_type)
        types_ok = ok if types_ok is None else (types_ok & ok)
    reason = (F.when(F.col(value_col).isNull(), F.lit(REASON_NULL))
              .when(F.col(_EVENT).isNull(), F.lit(REASON_MALFORMED))
              .when(~types_ok, F.lit(REASON_TYPE)))
    # The reason is produced by a generator over those columns: filters on it
    # (such as "valid only") then stay above the generator instead of being
    # pushed below it with the parse inlined, so each value is parsed once.
    staged = staged.select("*", F.inline(F.array(F.struct(reason.alias(_REASON)))))
    valid = F.col(_REASON).isNull()
    outs = [F.when(valid, F.col(f"_v_{field}")).cast(sql_type).alias(out)
            for field, (out, sql_type) in EVENT_FIELDS.items()]
    helpers = [_PARSED, _EVENT, *[f"_t_{f}" for f in EVENT_FIELDS], *[f"_v_{f}" for f in EVENT_FIELDS]]
    return staged.select("*", *outs).withColumnRenamed(_REASON, "reason").drop(*helpers)


def event_json(prefix: str = "") -> Column:
    """Compact JSON of an event's six fields, leaving out NULL fields.

    ``prefix`` is prepended to the column names (for joined or renamed rows).
    """
    fields = [F.col(prefix + out).alias(field) for field, (out, _) in sorted(EVENT_FIELDS.items())]
    return F.to_json(F.struct(*fields))
