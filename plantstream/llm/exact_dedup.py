"""Exact duplicates by distributed radix partitioning.

Documents are split by successive slices of their bytes, most significant first, until a group
holds one document or its text has ended. The first digit is the length and the first bytes; it
leaves few documents but copies, and only those have their whole texts compared. Equality is that
of the bytes themselves, never of a digest.

A text may have any number of copies, so a large group is dealt to several tasks in parts. Tasks exchange
one row for each part that has documents, never more than there are documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstream.llm.batches import checkpointed
from plantstream.sources.tables import read_table

#: Bytes of the first digit, and how many times wider each next digit is.
FIRST_BYTES, WIDER = 64, 64
#: Parts of a group that shares the first digit at most, and documents in a part of later groups.
FIRST_PARTS, PART_ROWS = 4096, 10_000


def ascii_lower(text: Column) -> Column:
    """A to Z in lower case, every other character as it is."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, letters, letters.lower()))


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc, keep_id, group_size, kept) for each row: doc holds the row's columns, whatever their names.

    keep_id is the id of the copy that stays, group_size the number of copies. Texts are equal if they
    are identical after lower-casing A to Z; null counts as empty. The row with the largest id stays;
    of rows that repeat this id, one. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    head = F.substring(F.encode(ascii_lower(F.substring(text, 1, FIRST_BYTES)), "UTF-8"), 1, FIRST_BYTES)
    digit = F.struct(F.octet_length(text).alias("size"), head.alias("head")).alias("digit")
    dealt = docs.select(F.struct("*").alias("doc"), digit, F.pmod(F.xxhash64(id_column), F.lit(FIRST_PARTS)).cast("int").alias("part"))
    doc_id, text = (F.col("doc").getField(name) for name in (id_column, text_column))

    shared = checkpointed(
        dealt.groupBy("digit").agg(F.count("*").alias("size"), F.collect_set("part").alias("parts")).where("size > 1")
        .select("digit", "size", F.explode("parts").alias("part")))
    alone = dealt.join(shared, ["digit", "part"], "left_anti")
    found = [alone.select("doc", doc_id.alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))]
    rows = checkpointed(
        dealt.join(shared, ["digit", "part"])
        .select("doc", F.monotonically_increasing_id().alias("row"), F.col("digit.size").cast("long").alias("group"), "size"))
    offset, width = 0, FIRST_BYTES * WIDER
    while not rows.isEmpty():
        data = F.encode(ascii_lower(F.coalesce(text, F.lit(""))), "UTF-8")
        part = F.pmod(F.xxhash64("row"), 1 + F.floor(F.col("size") / PART_ROWS))
        rows = rows.select("doc", "row", "group", F.substring(data, offset + 1, width).alias("digit"), part.alias("part"))
        groups = rows.groupBy("group", "digit").agg(
            F.min("row").alias("next"), F.max(F.struct(doc_id.alias("id"), "row")).alias("keep"), F.count("*").alias("copies"),
            F.collect_set("part").alias("parts")).withColumn("part", F.explode("parts"))
        offset, width = offset + width, width * WIDER
        ended = (F.col("copies") == 1) | (F.coalesce(F.octet_length(text), F.lit(0)) <= offset)
        split = checkpointed(
            rows.join(groups, ["group", "digit", "part"]).select("doc", "row", F.col("next").alias("group"), "keep", "copies", ended.alias("ended")))
        found.append(split.where("ended").select(
            "doc", F.col("keep.id").alias("keep_id"), F.col("copies").alias("group_size"),
            (F.col("row") == F.col("keep.row")).alias("kept")))
        rows = split.where("not ended").select("doc", "row", "group", F.col("copies").alias("size"))
    return reduce(DataFrame.unionAll, found)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the documents are exact copies, and which copy stays."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256).alias("text_sha256"))
    return mark_copies(docs).select("doc.doc_id", "keep_id", "group_size", "kept", "doc.text_sha256")


#: The same result in DuckDB, for the documents table.
EXACT_COPIES_SQL = """
WITH normal AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normal
WINDOW same AS (PARTITION BY text)
"""
