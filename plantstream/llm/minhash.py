"""Near duplicates by b-bit MinHash: texts whose sets of word shingles overlap to a given share.

Texts of equal sets count as one. Of each set's minima under many hash functions, bands of a few choose
the candidates. Then only the two lowest bits of each minimum are kept, packed into a few numbers. How
many of them agree, less those that agree by chance, estimates the similarity; pairs that may reach the
threshold are confirmed on the full sets.

Large groups are linked without comparing all their pairs. In each band, every set first meets the one
that shares bands with most others, which is the likeliest original of all copies; those that it doesn't
reach do the same among themselves. Then only the groups found so far are compared with each other. The
shingles that a set shares with no other group bound its overlap with them, which spares most sets that.
Full sets are larger than their texts, so they are built only for sets with a likely partner.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstream.llm.batches import checkpointed, with_text_columns
from plantstream.llm.components import components
from plantstream.llm.words import hashed, mixed, phrases, words_of
from plantstream.sources.tables import read_table

SHINGLE_WORDS, PERCENT = 5, 80
#: Two sets that overlap to 80 % miss each other in all bands once in 300,000 times.
BANDS, BAND_ROWS = 32, 5
MINIMA = BANDS * BAND_ROWS
#: Bits kept of each minimum; a 64-bit number holds 32 of them.
BITS = 2
#: By how many standard deviations an estimate may fall short before a pair is dropped.
MARGIN = 5
#: Ids of texts that are sent to every executor at most, some 200 MB; more are joined by a shuffle of the texts.
BROADCAST_IDS = 3_000_000
_ODD_BITS = 0x5555555555555555


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the different shingles of each text, sorted, and where each text's begin and end.

    A text of fewer words has one shingle, all of it; one without words has none. A to Z count as lower case.
    """
    words = words_of(column, lower=True)
    hashes, counts = hashed(words), words.counts()
    starts = np.arange(len(hashes))
    texts = words.texts()
    found = phrases(hashes, size)
    full = starts[: len(found)][texts[: len(found)] == texts[size - 1 :][: len(found)]]
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = [phrases(hashes[words.first[k] : words.first[k + 1]], int(counts[k])) for k in short]
    text = np.concatenate([texts[full], short])
    value = np.concatenate([found[full], *whole])
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(text), bool)
    new[1:] = (np.diff(text) != 0) | (value[1:] != value[:-1])
    return value[new], np.searchsorted(text[new], np.arange(len(column) + 1))


def minima(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The least value of each set, none of them empty, under every hash function: one row for each function."""
    keys = mixed(np.arange(1, 2 * MINIMA + 1, dtype=np.uint64))
    out = np.empty((MINIMA, len(starts)), np.uint64)
    for k in range(MINIMA):
        out[k] = np.minimum.reduceat((values ^ keys[2 * k]) * (keys[2 * k + 1] | np.uint64(1)), starts)
    # The upper half orders the values; the lower bits of a product are weak and get some of it.
    return out ^ (out >> np.uint64(32))


def band_keys(least: np.ndarray) -> np.ndarray:
    """One number for each band of minima, (sets, bands)."""
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], least.shape[1], axis=1)
    for k in range(BAND_ROWS):
        keys = mixed(keys ^ least[k::BAND_ROWS])
    return keys.T


def packed_bits(least: np.ndarray) -> np.ndarray:
    """The lowest bits of all minima, (sets, numbers)."""
    shifts = np.arange(0, 64, BITS, dtype=np.uint64)[None, :, None]
    low = (least & np.uint64((1 << BITS) - 1)).reshape(-1, 64 // BITS, least.shape[1])
    return np.bitwise_or.reduce(low << shifts, axis=1).T


def agreeing(a: Column, b: Column) -> Column:
    """How many minima agree in their lowest bits, from two packed signatures."""
    apart = [F.get(a, F.lit(k)).bitwiseXOR(F.get(b, F.lit(k))) for k in range(MINIMA * BITS // 64)]
    differ = [F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(_ODD_BITS))) for x in apart]
    return F.lit(MINIMA) - reduce(Column.__add__, differ)


def least_agreeing(percent: int) -> int:
    """The fewest agreeing minima at which two sets may still be similar to so many percent.

    Different minima agree in their lowest bits once in 2 ** BITS times.
    """
    chance = 2.0**-BITS
    share = chance + (1 - chance) * percent / 100
    return int(MINIMA * share - MARGIN * sqrt(MINIMA * share * (1 - share)))


def _signatures(docs: DataFrame, id_column: str, text_column: str, size: int) -> DataFrame:
    """(id, n_shingles, node, bands, bits): node is a digest of the set, null where it is empty."""

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        values, cuts = shingle_sets(batch.column(text_column), size)
        counts = np.diff(cuts)
        some = np.flatnonzero(counts)
        node, bands, bits = (np.full(len(counts), None, object) for _ in range(3))
        if len(some):
            least = minima(values, cuts[some])
            bands[some], bits[some] = list(band_keys(least).view(np.int64)), list(packed_bits(least).view(np.int64))
            node[some] = [xxhash.xxh3_128_digest(values[cuts[k] : cuts[k + 1]].tobytes()) for k in some]
        longs = pa.list_(pa.int64())
        return {"n_shingles": pa.array(counts), "node": pa.array(node, pa.binary()),
                "bands": pa.array(bands, longs), "bits": pa.array(bits, longs)}

    added = "n_shingles long, node binary, bands array<long>, bits array<long>"
    return with_text_columns(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), "text", added, compute, ["id"])


def _full_sets(docs: DataFrame, nodes: DataFrame, id_column: str, text_column: str, size: int) -> DataFrame:
    """(node, shingles) of each of the nodes (node, first), from the text of the row with the id first."""

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        values, cuts = shingle_sets(batch.column(text_column), size)
        sets = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(values.view(np.int64)))
        digests = [xxhash.xxh3_128_digest(values[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])]
        return {"node": pa.array(digests, pa.binary()), "shingles": sets}

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    ids = nodes.select("first").distinct()
    if nodes.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    texts = texts.join(ids, texts["id"].eqNullSafe(ids["first"]), "left_semi")
    # Rows that repeat an id may hold other texts, and equal ones twice.
    found = with_text_columns(texts, "text", "node binary, shingles array<long>", compute, [])
    return checkpointed(found.join(nodes.select("node"), "node", "left_semi").dropDuplicates(["node"]))


def _overlap(one: Column, other: Column, percent: int) -> Column:
    """Whether two sets overlap to so many percent of their union."""
    both = F.size(F.array_intersect(one, other)).cast("long")
    return 100 * both >= percent * (F.size(one) + F.size(other) - both)


def _with_bounds(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Members with their sets and how many shingles of these are common, that is, held by other groups too.

    No overlap with a set of another group is larger than that. Members that can't reach the percentage with
    any are left out, so groups that only share a passage are never compared set by set.
    """
    held = sets.join(members.select("node", F.xxhash64("node_root").alias("group")).distinct(), "node")
    shingles = held.select("node", "group", F.explode("shingles").alias("shingle"))
    shared = shingles.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    common = shingles.join(shared, "shingle", "left_semi").groupBy("node").agg(F.count("*").alias("common"))
    bounds = held.join(common, "node").select("node", "shingles", F.size("shingles").cast("long").alias("size"), "common")
    # Written once for each set, not for each of its bands.
    return members.join(checkpointed(bounds.where(100 * F.col("common") >= percent * F.col("size"))), "node")


def _grouped(rows: DataFrame, links: DataFrame, name: str) -> DataFrame:
    """The rows with the group of the node that the column names; one without a link is a group of its own."""
    group = components(links).select(F.col("node").alias(name), F.col("root").alias(f"{name}_root"))
    return rows.join(group, name, "left").withColumn(f"{name}_root", F.coalesce(f"{name}_root", name))


def _confirmed(pairs: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full sets overlap to so many percent."""
    pairs = checkpointed(pairs.distinct())
    sets = sets_of(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    one, other = (sets.select(F.col("node").alias(name), F.col("shingles").alias(f"in_{name}")) for name in ("a", "b"))
    both = pairs.join(one, "a").join(other, "b")
    return checkpointed(both.where(_overlap(F.col("in_a"), F.col("in_b"), percent)).select("a", "b"))


def _prefixed(rows: DataFrame) -> DataFrame:
    """The rows with a_ before every name."""
    return rows.select([F.col(name).alias(f"a_{name}") for name in rows.columns])


def _links(members: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Confirmed links (a, b) that connect all sets which similar pairs connect.

    members has a row (key, node, bits, others) for each band that a set shares with others; sets_of gives
    the full sets of some nodes. They are only asked for where an estimate reaches the threshold.
    """
    enough = least_agreeing(percent)
    found, rest, unmet = [], members, None
    while True:
        # Each band's likeliest original meets all others of the band that no earlier one has reached.
        met = rest.groupBy("node").agg(F.sum("others").alias("met"))
        first = rest.join(met, "node").groupBy("key").agg(F.max(F.struct("met", "node", "bits")).alias("main"))
        first = first.select("key", F.col("main.node").alias("main"), F.col("main.bits").alias("main_bits"))
        rest = checkpointed(rest.join(first, "key").where("node <> main").withColumn(
            "likely", agreeing(F.col("bits"), F.col("main_bits")) >= enough).drop("main_bits"))
        new = _confirmed(rest.where("likely").select(F.col("node").alias("a"), F.col("main").alias("b")), sets_of, percent)
        if unmet is None:
            # The first original has met its whole band, so a band of two is done with.
            unmet = rest = rest.where("others > 1")
        elif new.isEmpty():
            break
        found.append(new)
        reached = new.select(F.col("a").alias("node"), F.col("b").alias("main"))
        rest = checkpointed(rest.join(reached, ["node", "main"], "left_anti").select(*members.columns))

    links = reduce(DataFrame.unionAll, found)
    # In a band of several groups, all sets outside the largest are compared with those of other groups.
    grouped = checkpointed(_grouped(unmet.select("key", "node", "bits"), links, "node"))
    largest = grouped.groupBy("key", "node_root").count().groupBy("key").agg(
        F.max(F.struct("count", "node_root"))["node_root"].alias("main_root"), F.count("*").alias("groups")).where("groups > 1")
    rows = checkpointed(grouped.join(largest.drop("groups"), "key"))
    # Rows without any likely partner in another group go before the full sets come in.
    outside, inside = rows.where("node_root <> main_root"), rows.where("node_root = main_root")
    likely = ((F.col("a_key") == F.col("key")) & (F.col("a_node_root") != F.col("node_root"))
              & (agreeing(F.col("a_bits"), F.col("bits")) >= enough))
    rows = checkpointed(outside.join(_prefixed(rows), likely, "left_semi").unionAll(inside.join(_prefixed(outside), likely, "left_semi")))
    rows = _with_bounds(rows, sets_of(rows.select("node").distinct()), percent)
    apart, most = _prefixed(rows.where("node_root <> main_root")), F.least("a_common", "common")
    last = apart.join(rows, likely & (100 * most >= percent * (F.col("a_size") + F.col("size") - most))
                      & _overlap(F.col("a_shingles"), F.col("shingles"), percent))
    return checkpointed(links.unionAll(last.select(F.col("a_node").alias("a"), F.col("node").alias("b")).distinct()))


def similar_texts(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = PERCENT,
) -> DataFrame:
    """(id, n_shingles, component_id) for each row.

    Rows are linked if their sets of shingles overlap to so many percent of their union; component_id is
    the smallest id reachable over links, itself included. Shingles are told apart by a 64-bit hash. A null
    or empty text has no shingles and no links. Rows that repeat an id each come back; null ids are passed
    over, so component_id is null only where no id is reachable. An empty table gives no rows.
    """
    rows = checkpointed(_signatures(docs, id_column, text_column, shingle_words))
    some = rows.where("node is not null")
    first = checkpointed(some.groupBy("node").agg(F.min("id").alias("first")))
    bands = some.select("node", "bands").distinct().select("node", F.explode("bands").alias("key"))
    shared = bands.groupBy("key").agg((F.count("*") - 1).alias("others")).where("others > 0")
    members = checkpointed(bands.join(shared, "key"))
    signed = some.join(members.select("node").distinct(), "node", "left_semi").select("node", "bits").distinct()
    members = checkpointed(members.join(signed, "node"))

    def sets_of(nodes: DataFrame) -> DataFrame:
        return _full_sets(docs, checkpointed(first.join(nodes, "node", "left_semi")), id_column, text_column, shingle_words)

    group = components(_links(members, sets_of, percent))
    lowest = group.join(first, "node").groupBy("root").agg(F.min("first").alias("lowest"))
    group = group.join(lowest, "root").select("node", "lowest")
    found = first.join(group, "node", "left").select("node", F.coalesce("lowest", "first").alias("component_id"))
    return rows.join(found, "node", "left").select(
        F.col("id").alias(id_column), "n_shingles",
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar texts that each document belongs to, by shingles of four words; its first one stays."""
    found = similar_texts(read_table(spark, folder, "documents"), shingle_words=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
