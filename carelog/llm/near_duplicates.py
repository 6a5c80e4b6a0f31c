"""Near-duplicate texts by SimHash fingerprints.

A text's fingerprint holds, bit by bit, the majority over the hashes of its word shingles. Texts
whose fingerprints differ in few bits are linked, and linked texts form groups.

Copies share a fingerprint, so everything here works on distinct fingerprints. Those that differ in
at most k bits agree on one of k + 1 bands of bits, which deals the search out over the cluster. A
table of distances to reference fingerprints then discards most pairs of a band: two fingerprints
within k bits differ by at most k in their distance to any reference. Rows lie sorted by the first
distance, so a fingerprint meets only neighbours; the other references discard more, and the
survivors are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from carelog.llm.components import smallest_in_component
from carelog.llm.storage import stored
from carelog.llm.text_udf import text_function

#: Reference fingerprints: the pivots of the distance table.
PIVOTS = np.random.default_rng(64).integers(0, 2**64, 12, np.uint64)
#: Fingerprints of one band value that one task compares with each other; larger sets are dealt out.
BAND_ROWS = 50_000


def simhash(text: bytes, words: int = 3) -> int:
    """The fingerprint of a text's shingles of ``words`` words, repeats included; letters A-Z count
    as lower case. A shorter text is one shingle, a text without words gives zero."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    size = min(words, len(tokens))
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(size))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """Each text's fingerprint as a long; null counts as a text without words."""

    def build():
        return lambda texts: [simhash(text.encode(), words) for text in texts]

    return text_function(build, LongType())(text)


def close_pairs(key: np.ndarray, prints: np.ndarray, bits: int) -> Iterator[tuple]:
    """Positions (i, j) of fingerprints with equal keys that differ in at most ``bits`` bits, one
    distance in the order at a time. Rows come sorted by key and distance to the first pivot."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    i, step = np.arange(len(prints)), 0
    while len(i):
        step += 1
        i = i[i + step < len(prints)]
        j = i + step
        # the order makes both conditions fail for good once they fail
        near = (key[i] == key[j]) & (table[j, 0] - table[i, 0] <= bits)
        i, j = i[near], j[near]
        kept = np.abs(table[i] - table[j]).max(axis=1, initial=0) <= bits
        a, b = i[kept], j[kept]
        linked = np.bitwise_count(prints[a] ^ prints[b]) <= bits
        yield a[linked], b[linked]


def spanning_links(key: np.ndarray, prints: np.ndarray, bits: int) -> np.ndarray:
    """For each row the position of the first row it is connected with through close pairs. It
    keeps what is connected without listing every pair of a large group."""
    root = np.arange(len(prints))
    for a, b in close_pairs(key, prints, bits):
        while len(a):
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            apart = low != high
            a, b, low, high = a[apart], b[apart], low[apart], high[apart]
            if len(a):
                np.minimum.at(root, high, low)
                while (root[root] != root).any():
                    root = root[root]
    return root


def fingerprint_links(prints: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``bits`` bits apart.

    ``prints`` has one long column ``fingerprint`` without repeats. A group of n connected
    fingerprints gives fewer than n links for each band, not all of its pairs.
    """
    edges = [round(64 * k / (bits + 1)) for k in range(bits + 2)]
    bands = F.array(*(
        F.struct(F.lit(k).alias("band"),
                 F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - high), 64 - high + low)
                 .alias("value"))
        for k, (low, high) in enumerate(zip(edges, edges[1:]))))
    rows = prints.select("fingerprint", F.inline(bands))
    sizes = stored(rows.groupBy("band", "value").agg(F.count("*").alias("n"))
                   .where("n > 1"), "bands")
    # a large band value is cut into parts, and every pair of parts meets in one task
    parts = F.ceil(F.col("n") / BAND_ROWS)
    own = F.pmod(F.xxhash64("fingerprint"), parts)
    pivot = int(PIVOTS[0].astype(np.int64))
    dealt = (
        rows.join(sizes, ["band", "value"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .select("fingerprint",
                F.xxhash64("band", "value", F.least("own", "other"), F.greatest("own", "other"))
                .alias("cell"),
                F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(pivot))).alias("distance"))
        .repartition("cell").sortWithinPartitions("cell", "distance"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, found = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            cell = np.append(cell, batch["cell"].to_numpy())
            found = np.append(found, batch["fingerprint"].to_numpy().view(np.uint64))
            # the last cell may go on in the next batch
            done = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
            yield star(cell[:done], found[:done])
            cell, found = cell[done:], found[done:]
        yield star(cell, found)

    def star(cell: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
        root = spanning_links(cell, found, bits)
        far = root != np.arange(len(root))
        signed = found.view(np.int64)
        return pa.record_batch({"a": signed[far], "b": signed[root[far]]})

    return dealt.mapInArrow(link, "a long, b long")


def smallest_near_copy(rows: DataFrame, bits: int = 2) -> DataFrame:
    """Per distinct fingerprint, the smallest ``member`` among all rows that can be reached over
    links of at most ``bits`` differing bits.

    ``rows`` has the columns ``fingerprint`` and ``member`` (any type with an order; null members
    count only where there is no other). The result has the columns ``fingerprint`` and ``first``.
    """
    classes = stored(rows.groupBy("fingerprint").agg(F.min("member").alias("member")), "classes")
    links = stored(fingerprint_links(classes.select("fingerprint"), bits), "links")
    return smallest_in_component(classes, links)


def near_duplicate_groups(docs: DataFrame, key: str, text: str = "text", words: int = 3,
                          bits: int = 2) -> DataFrame:
    """One row per row of ``docs``: its key, its ``fingerprint`` (long) and ``first``, the smallest
    key of its group, itself included.

    Null, empty and blank texts share the fingerprint zero and so form one group with others near
    zero. Repeated rows stay as they are; an empty table gives an empty result.
    """
    rows = stored(docs.select(F.col(key).alias("member"),
                              fingerprint(F.col(text), words).alias("fingerprint")), "prints")
    return (rows.join(smallest_near_copy(rows, bits), "fingerprint")
            .select(F.col("member").alias(key), "fingerprint", "first"))


def keep_first_copies(docs: DataFrame, key: str, text: str = "text", words: int = 3,
                      bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest key, and one
    of them if several rows have it. Columns stay as they are."""
    marked = stored(docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"),
                 F.monotonically_increasing_id().alias("place")).alias("member"),
        fingerprint(F.col(text), words).alias("fingerprint")), "marked")
    first = smallest_near_copy(marked.select("fingerprint", "member"), bits)
    kept = stored(first.select(F.col("first.place").alias("place")).distinct(), "kept")
    # the same plan at every size: texts are dealt out by place and meet a small set of longs
    return (marked.select("row", "member.place")
            .join(kept.hint("shuffle_hash"), "place", "left_semi")
            .select("row.*"))
