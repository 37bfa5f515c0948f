"""Chat records of any known layout, formatted as training text with a loss mask.

The nested field paths of a record are hashed to a schema fingerprint, which selects a declarative
mapping to canonical turns. A record of no known fingerprint gets the first mapping whose fields it has,
whatever else it holds. The template marks each turn with control strings; those that occur inside
texts are escaped with a backslash, so the turns can be read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Field paths of a record: a dict by name, a list for the elements of an array, None for a value.
Fields = dict | list | None
BEGIN, END = "<|im_start|>", "<|im_end|>\n"
#: What follows the bracket of a control string, in this template and in other common ones.
_CONTROL = r"(?=\||/?s>|/?INST\])"
_VALUE_TYPES = r"(?<=[<\s]|^)(STRING|BIGINT|DOUBLE|FLOAT|BOOLEAN|VOID|DATE|TIMESTAMP(_NTZ)?|BINARY|VARIANT|DECIMAL\([0-9, ]*\))(?=[,>]|$)"


@dataclass(frozen=True)
class Layout:
    """How records with these fields become turns.

    turns gives (role, fields of its text) for each turn. Where a record has an array of turns, array
    names it, and role and text the fields of its elements. roles renames roles. A record may lack the
    optional fields.
    """

    name: str
    fields: Fields
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    array: str = ""
    number: str = ""
    role: str = ""
    text: str = ""
    roles: dict[str, str] = field(default_factory=dict, hash=False)
    optional: tuple[str, ...] = ()


LAYOUTS = (
    Layout("turn", {"turn": None, "role": None, "text": None}, number="turn", role="role", text="text"),
    Layout("messages", {"messages": [{"role": None, "content": None}]}, array="messages", role="role", text="content"),
    Layout("exchange", {"conversations": [{"from": None, "value": None}]}, array="conversations", role="from", text="value",
           roles={"human": "user", "gpt": "assistant"}),
    Layout("instruction", {"instruction": None, "input": None, "output": None},
           (("user", ("instruction", "input")), ("assistant", ("output",))), optional=("input",)),
    Layout("prompt", {"prompt": None, "completion": None}, (("user", ("prompt",)), ("assistant", ("completion",)))),
)


def _shape(fields: Fields) -> str:
    if isinstance(fields, dict):
        return "OBJECT<" + ", ".join(f"{name}: {_shape(fields[name])}" for name in sorted(fields)) + ">"
    return f"ARRAY<{_shape(fields[0])}>" if fields else "_"


def schema_fingerprint(record: Column) -> Column:
    """A hash of the nested field paths of a variant, whatever the types of its values."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), _VALUE_TYPES, "_"))


def _turns(layout: Layout, record: Column) -> Column:
    """The turns of a record in this layout, as an array of (turn, role, text)."""

    def value(name: str) -> Column:
        return F.try_variant_get(record, f"$.{name}", "string")

    def turn(number: Column, role: Column, text: Column) -> Column:
        for old, new in layout.roles.items():
            role = F.when(role == old, new).otherwise(role)
        empty = F.lit("")
        return F.struct(number.cast("long").alias("turn"), F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text"))

    if layout.array:
        found = F.try_variant_get(record, f"$.{layout.array}", f"array<struct<`{layout.role}`:string,`{layout.text}`:string>>")
        return F.transform(found, lambda one, k: turn(k, one[layout.role], one[layout.text]))
    if layout.number:
        return F.array(turn(F.try_variant_get(record, f"$.{layout.number}", "long"), value(layout.role), value(layout.text)))
    return F.array(*[
        turn(F.lit(k), F.lit(role), F.array_join(F.filter(F.array(*map(value, names)), lambda text: text != ""), "\n"))
        for k, (role, names) in enumerate(layout.turns)
    ])


def _holds(layout: Layout, record: Column) -> Column:
    """Whether the record has every field that the layout needs."""
    needed = [F.try_variant_get(record, f"$.{name}", "variant").isNotNull() for name in layout.fields if name not in layout.optional]
    return reduce(Column.__and__, needed)


def canonical_turns(records: DataFrame, id_column: str, record_column: str, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """(id, turn, role, text), one row per turn, for variants in any of the layouts.

    Null roles and texts are empty; one of a wrong type is too. A record in no known layout gives one row whose turn, role and text
    are null, so that none is lost unseen.
    """
    record = F.col("record")
    known = [F.when(F.col("fingerprint") == F.xxhash64(F.lit(_shape(layout.fields))), k) for k, layout in enumerate(layouts)]
    fitting = [F.when(_holds(layout, record), k) for k, layout in enumerate(layouts)]
    turns = reduce(lambda rest, one: F.when(F.col("layout") == one[0], _turns(one[1], record)).otherwise(rest), enumerate(layouts), F.lit(None))
    return (
        records.select(F.col(id_column).alias("id"), F.col(record_column).alias("record"))
        .withColumn("fingerprint", schema_fingerprint(record))
        .withColumn("layout", F.coalesce(*known, *fitting))
        .select("id", F.explode_outer(turns).alias("turn"))
        .select(F.col("id").alias(id_column), "turn.*")
    )


def escaped(text: Column) -> Column:
    """The text with one more backslash in every control string."""
    return F.regexp_replace(text, r"([<\[]\\*)" + _CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _CONTROL, "$1")


def format_chats(turns: DataFrame, id_column: str, learn: str = "assistant") -> DataFrame:
    """(id, formatted, loss_spans) for each conversation, from its turns in order.

    loss_spans are the places (start, length) in characters of the texts to learn from: those of one
    role. Turns with equal numbers are ordered by role and text, and repeated ones stay. Rows without
    role, from unknown records, add nothing.
    """
    header = F.concat(F.lit(BEGIN), F.url_encode("role"), F.lit("\n"))
    in_order = Window.partitionBy("id").orderBy("turn", "role", "text")
    pieces = (
        turns.select(F.col(id_column).alias("id"), "turn", "role", "text")
        .select("id", "role", F.row_number().over(in_order).alias("place"), header.alias("header"), escaped(F.col("text")).alias("body"))
        .withColumn("piece", F.concat("header", "body", F.lit(END)))
        .withColumn("end", F.sum(F.char_length("piece")).over(Window.partitionBy("id").orderBy("place")))
    )
    start = F.col("end") - F.char_length("body") - len(END)
    span = F.when(F.col("role") == learn, F.struct(start.alias("start"), F.char_length("body").alias("length")))
    gathered = pieces.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("place", "piece", span.alias("span")))).alias("all"))
    return gathered.select(
        F.col("id").alias(id_column), F.array_join("all.piece", "").alias("formatted"),
        F.filter("all.span", lambda one: one.isNotNull()).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        F.url_decode(F.substring(F.substring_index(part, "\n", 1), len(BEGIN) + 1, 1 << 30)).alias("role"),
        unescaped(F.substring(part, F.char_length(F.substring_index(part, "\n", 1)) + 2, F.lit(1 << 30))).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, one after the other."""
    return F.array_join(F.transform(spans, lambda span: unescaped(
        F.substring(formatted, (span["start"] + 1).cast("int"), span["length"].cast("int")))), "")


def formatted_turns(conversations: DataFrame) -> DataFrame:
    """Conversations given by turn (conv_id, turn, role, text) formatted, with digests of what the output says."""
    record = F.to_variant_object(F.struct("turn", "role", "text")).alias("record")
    chats = format_chats(canonical_turns(conversations.select("conv_id", record), "conv_id", "record"), "conv_id")
    turns = read_turns(F.col("formatted"))
    said = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return chats.withColumns({"turns": turns, "loss": loss_text(F.col("formatted"), F.col("loss_spans"))}).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
