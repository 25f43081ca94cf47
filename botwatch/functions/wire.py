"""The click wire format: one JSON object per record.

A record is accepted when its text is exactly one JSON object in which

* ``unix_time`` is a JSON integer in [0, 253402300799] (whole seconds),
* ``ip`` is a JSON string,
* ``category_id`` is absent, null, or an integer in int range,
* ``type`` is absent, null, or a string.

Other keys are ignored.  Text is kept exactly: no trimming, case folding or
Unicode normalisation.  The text is parsed into a VARIANT with
``try_parse_json`` (invalid JSON gives null instead of failing the job);
the JSON type of each field is then read from the variant, so a quoted
number or a numeric address is rejected rather than coerced.  The parser
stops after the first value, so the text is parsed inside an object and
inside an array: text after the value breaks at least one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botwatch.settings import MAX_UNIX_TIME, MIN_UNIX_TIME

# JSON's four white-space characters, allowed around the object.
JSON_BLANKS = " \t\r\n"

INT_MIN = -(2 ** 31)
INT_MAX = 2 ** 31 - 1

# Columns added by parse_wire.
WIRE_FIELDS = ["accepted", "reject_reason", "unix_time", "category_id", "ip", "event_type"]


def _field_type(v: Column, key: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{key}", "variant"))


def _is_number(v: Column, key: str, json_type: Column, repair: bool) -> Column:
    """Whether the field is a JSON integer; with ``repair`` also text of digits alone."""
    if not repair:
        return json_type == "BIGINT"
    digits = F.try_variant_get(v, f"$.{key}", "string").rlike("^[0-9]+$")
    return (json_type == "BIGINT") | ((json_type == "STRING") & digits)


def parse_wire(df: DataFrame, text: str = "value_text", repair: bool = False) -> DataFrame:
    """Add the decoded wire fields of column ``text`` to ``df``.

    With ``repair``, numbers may be given as text, and a ``unix_time`` past
    the valid range counts as milliseconds.

    Adds ``accepted`` (never null), ``reject_reason`` (null when accepted),
    and ``unix_time``, ``category_id``, ``ip``, ``event_type``, which are
    null for rejected records.
    """
    t = F.col(text)
    trimmed = F.btrim(t, F.lit(JSON_BLANKS))
    inside = F.try_parse_json(F.concat(F.lit('{"record":'), t, F.lit(',"end":1}')))
    parsed = df.withColumn("_wire", F.variant_get(inside, "$.record", "variant"))
    v = F.col("_wire")
    alone = F.try_parse_json(F.concat(F.lit("["), t, F.lit(",1]"))).isNotNull()
    ut_type, ip_type = _field_type(v, "unix_time"), _field_type(v, "ip")
    cat_type, type_type = _field_type(v, "category_id"), _field_type(v, "type")
    unix_time = F.try_variant_get(v, "$.unix_time", "bigint")
    if repair:
        unix_time = F.when(unix_time > MAX_UNIX_TIME, ((unix_time - unix_time % 1000) / 1000).cast("bigint")).otherwise(unix_time)
    category = F.try_variant_get(v, "$.category_id", "bigint")
    reason = (
        F.when(t.isNull() | (F.length(t) == 0), F.lit("empty payload"))
        .when(v.isNull() | ~trimmed.startswith("{") | ~trimmed.endswith("}") | ~alone,
              F.lit("not one JSON object"))
        .when(~_is_number(v, "unix_time", ut_type, repair) | ut_type.isNull() | unix_time.isNull()
              | ~unix_time.between(MIN_UNIX_TIME, MAX_UNIX_TIME),
              F.lit("unix_time missing, not an integer or out of range"))
        .when(ip_type.isNull() | (ip_type != "STRING"), F.lit("ip missing or not a string"))
        .when(cat_type.isNotNull() & (cat_type != "VOID")
              & (~_is_number(v, "category_id", cat_type, repair) | category.isNull()
                 | ~category.between(INT_MIN, INT_MAX)),
              F.lit("category_id not an int"))
        .when(type_type.isNotNull() & (type_type != "VOID") & (type_type != "STRING"),
              F.lit("type not a string"))
    )
    # The checks and field reads are produced by a generator over a
    # one-element array.  A filter on `accepted` then stops above the
    # generator instead of being pushed below it with the parse inlined
    # into every use, so each record is parsed and checked once.
    decoded = F.struct(reason.alias("reject_reason"), unix_time.alias("_ut"),
                       F.try_variant_get(v, "$.category_id", "int").alias("_cat"),
                       F.try_variant_get(v, "$.ip", "string").alias("_ip"),
                       F.try_variant_get(v, "$.type", "string").alias("_type"))
    parsed = parsed.select(*df.columns, F.inline(F.array(decoded)))
    ok = F.col("reject_reason").isNull()
    return (parsed.withColumn("accepted", ok)
            .withColumn("unix_time", F.when(ok, F.col("_ut")))
            .withColumn("category_id", F.when(ok, F.col("_cat")))
            .withColumn("ip", F.when(ok, F.col("_ip")))
            .withColumn("event_type", F.when(ok, F.col("_type")))
            .drop("_ut", "_cat", "_ip", "_type"))


def wire_json(unix_time: Column, category_id: Column, ip: Column, event_type: Column,
              keep_nulls: bool = True) -> Column:
    """One wire record as JSON text, the inverse of :func:`parse_wire`.

    With ``keep_nulls`` a null category or type is written as JSON null;
    otherwise the key is left out.  Non-ASCII text is written as is.
    """
    record = F.struct(unix_time.cast("bigint").alias("unix_time"),
                      category_id.cast("int").alias("category_id"),
                      ip.cast("string").alias("ip"),
                      event_type.cast("string").alias("type"))
    options = {"ignoreNullFields": "false"} if keep_nulls else {}
    return F.to_json(record, options)


def strip_one_cr(line: Column) -> Column:
    """Drop one trailing carriage return, as a Windows line end leaves it."""
    return F.when(line.endswith("\r"),
                  F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)
