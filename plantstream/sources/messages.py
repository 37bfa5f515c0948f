"""Decoding of raw sensor messages into typed eight-field events.

A message is a valid event when its text is one strict JSON object (double
quotes, nothing after it) whose keys ``tagName``, ``measurementType``,
``tagId``, ``tagType``, ``train`` and ``processBlock`` hold JSON strings,
``timestamp`` a JSON number with a whole value in the 64-bit range and
``value`` a JSON number, none of them null. Keys are case-sensitive and extra
keys are ignored. Numbers are not read from strings and strings are not read
from numbers, so ``"tagId": 101`` or ``"value": "2.5"`` make a message invalid.

The JSON is parsed once into a variant; each field's variant type is checked
and the typed value extracted, all in JVM built-ins. Malformed text (cut
short, single quotes, trailing text, empty) is dropped by default; in
``mode="fail"`` the query stops on the first such message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The eight event fields: JSON key, output column, kind of JSON value required.
EVENT_FIELDS = (
    ("tagName", "tag_name", "string"),
    ("measurementType", "measurement_type", "string"),
    ("tagId", "tag_id", "string"),
    ("tagType", "tag_type", "string"),
    ("train", "train", "string"),
    ("processBlock", "process_block", "string"),
    ("timestamp", "timestamp", "whole"),
    ("value", "value", "number"),
)
EVENT_COLUMNS = tuple(out for _, out, _ in EVENT_FIELDS)
EVENT_SCHEMA = (
    "tag_name string, measurement_type string, tag_id string, tag_type string, "
    "train string, process_block string, timestamp bigint, value double"
)

def _is_numeric(f: Column) -> Column:
    kind = F.schema_of_variant(f)
    return (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL(")


def _decoded_fields(obj: Column) -> list[Column]:
    """Validity of a parsed object followed by the eight typed fields."""
    checks: list[Column] = [obj.isNotNull()]
    typed: list[Column] = []
    for key, out, kind in EVENT_FIELDS:
        f = F.variant_get(obj, f"$.{key}", "variant")
        if kind == "string":
            checks.append(F.schema_of_variant(f) == "STRING")
            typed.append(F.try_variant_get(obj, f"$.{key}", "string").alias(out))
        elif kind == "number":
            checks.append(_is_numeric(f))
            typed.append(F.try_variant_get(obj, f"$.{key}", "double").alias(out))
        else:
            whole = F.try_variant_get(obj, f"$.{key}", "decimal(38,18)")
            checks.append(_is_numeric(f))
            # A decimal may have more places than fit above.
            checks.append(~(F.schema_of_variant(f).startswith("DECIMAL(")
                            & F.try_variant_get(obj, f"$.{key}", "string").rlike(r"\.0*[1-9]")))
            checks.append(whole.isNotNull() & (whole == F.floor(whole))
                          & whole.between(F.lit(-(2 ** 63)).cast("decimal(38,18)"),
                                          F.lit(2 ** 63 - 1).cast("decimal(38,18)")))
            typed.append(F.try_variant_get(obj, f"$.{key}", "bigint").alias(out))
    valid = F.lit(True)
    for c in checks:
        valid = valid & F.coalesce(c, F.lit(False))
    return [valid.alias("_valid"), *typed]


def decode_frame(messages: DataFrame, *, value_col: str = "value", mode: str = "drop",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns, the text as ``_msg``, ``_malformed``, ``_valid`` and the eight typed fields.

    The text is wrapped in ``[ ]`` before parsing, so trailing text after the
    object (which the variant parser would ignore) becomes a parse error. The
    parse, the object and the fields are built in three stacked projections;
    Catalyst keeps them apart because collapsing them would repeat the parse,
    so each message is parsed once and every field read from that one variant.
    """
    if mode not in ("drop", "fail"):
        raise ValueError("mode must be 'drop' or 'fail'")
    text = F.col(value_col)
    parsed = messages.select(
        *keep, text.alias("_msg"),
        F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).alias("_w"),
        F.rtrim(text, F.lit(" \t\r\n")).endswith("}").alias("_eb"),
    )
    w = F.col("_w")
    first = F.variant_get(w, "$[0]", "variant")
    # A bracket in the text may close the array early, and the parser ignores what follows; as a
    # member of an object, such a text is an error.
    whole = ~F.col("_msg").contains("]") | F.try_parse_json(
        F.concat(F.lit('{"m":'), F.col("_msg"), F.lit("}"))).isNotNull()
    malformed = F.col("_msg").isNotNull() & w.isNull()
    if mode == "fail":
        malformed = F.when(
            malformed, F.raise_error(F.concat(F.lit("malformed sensor message: "), F.substring("_msg", 1, 200)))
        ).otherwise(F.lit(False))
    objects = parsed.select(
        *keep, "_msg", malformed.alias("_malformed"),
        F.when(w.isNotNull() & F.col("_eb") & whole & F.variant_get(w, "$[1]", "variant").isNull()
               & F.schema_of_variant(first).startswith("OBJECT<"), first).alias("_o"),
    )
    return objects.select(*keep, "_msg", "_malformed", *_decoded_fields(F.col("_o")))


def split_decoded(messages: DataFrame, *, value_col: str = "value", mode: str = "drop",
                  keep: tuple[str, ...] = (), valid: bool = True) -> DataFrame:
    """The valid (or the invalid) decoded messages.

    The choice runs through a generator over a one-element array, so the
    optimizer cannot push it below the projections as a filter that would
    parse every message a second time.
    """
    d = decode_frame(messages, value_col=value_col, mode=mode, keep=keep)
    cols = [*keep, "_msg", *EVENT_COLUMNS]
    # In fail mode ``_malformed`` raises on the first malformed text; it must be read to take effect.
    chosen = F.col("_valid") & ~F.col("_malformed") if valid else ~F.col("_valid") | F.col("_malformed")
    return d.select(F.inline(F.when(chosen, F.array(F.struct(*cols)))))


def decode_events(messages: DataFrame, *, value_col: str = "value", mode: str = "drop",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """The valid messages as typed events (repeats each give a row); ``keep`` adds source columns."""
    d = split_decoded(messages, value_col=value_col, mode=mode, keep=keep, valid=True)
    return d.select(*EVENT_COLUMNS, *keep)


def rejected_messages(messages: DataFrame, *, value_col: str = "value", mode: str = "drop",
                      columns: tuple[str, ...] = ("kafka_partition", "kafka_offset", "kafka_ts")) -> DataFrame:
    """Quarantine: the messages that decoding drops, with their position in the topic."""
    d = split_decoded(messages, value_col=value_col, mode=mode, keep=columns, valid=False)
    return d.select(*columns, F.col("_msg").alias(value_col))
