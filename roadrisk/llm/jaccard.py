"""Near-duplicate documents: a parity-sketch join on word shingles.

A document's shingle hashes are dealt to parts and combined by XOR, so a shingle
that only one of two documents has changes one part: the number of parts in
which their sketches differ never exceeds their symmetric difference. Documents
whose sets are similar enough therefore agree on some part, and are joined on
equal parts within bands of set size. Of a document's parts, ordered by how many
documents share them, the most frequent ones are not needed for that; a passage
that many documents share thus brings no candidates.

The same hashes give each set a sketch of single bits, the parity of its shingles
with each number. The bits in which two sketches differ are a lower bound too, so a
candidate pair with more of them than similar sets can have is dropped before its
texts are fetched. The others are verified on their whole sets.

Only groups are wanted, not all pairs in them. Documents with equal keys are first
compared with one of them, then with random neighbours while that joins groups, and
at last with all documents of other groups that their sketches don't rule out.

Large sets are joined on ``PARTS`` parts only. A pair at the threshold agrees on
each with a probability of at least 0.4, so it has fewer than ``AGREED`` in
common about once in 10^9 pairs; sets of under ``SMALL`` shingles are joined on
single shingles, without any such chance."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.llm.components import connected_components
from roadrisk.llm.shingles import Shingler, mix
from roadrisk.llm.storage import stored

#: Similar sets have 100 * intersection >= THRESHOLD * union.
THRESHOLD = 80
PARTS, AGREED, SMALL = 64, 5, 64


def parities(shingles: np.ndarray, bits: int) -> np.ndarray:
    """For each of ``bits`` numbers whether an odd number of shingles has it, packed."""
    odd = np.bincount((shingles >> np.uint64(33)) % np.uint64(bits), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sketch(shingles: np.ndarray) -> list[tuple[int, np.ndarray, int, np.ndarray]]:
    """For each size band of a set: its number, the set's keys, how many of them a
    similar set is sure to share, and the parity bits."""
    size, out = len(shingles), []
    if 0 < size * THRESHOLD < SMALL * 100:
        out.append((0, shingles, -(-size * THRESHOLD // 100), parities(shingles, 256)))
    if size >= SMALL:
        band = size.bit_length()
        for upper in {1 << band, 1 << (size * 100 // THRESHOLD).bit_length()}:  # the own band, and that of the largest similar set
            part = (shingles >> np.uint64(11)) % np.uint64(max(PARTS, upper // 4))
            chosen = np.flatnonzero(part < PARTS)
            order = chosen[np.argsort(part[chosen], kind="stable")]
            numbers, starts = np.unique(part[order], return_index=True)
            if len(starts):
                keys = mix(np.bitwise_xor.reduceat(shingles[order], starts) + mix(numbers + np.uint64(upper << 8)))
                out.append((upper.bit_length(), keys, AGREED, parities(shingles, max(256, upper))))
    return out


def _sketched(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc``, ``n_shingles``, ``node`` (a hash of the whole set, null if it is
    empty) and ``bands`` of keys."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            sizes, nodes, bands = [], [], []
            for text in batch.column(1):
                own = shingler.set(text.as_py())
                sizes.append(len(own))
                nodes.append(int(mix(np.add.reduce(mix(own), keepdims=True))[0].astype(np.int64)) if len(own) else None)
                bands.append([{"band": n, "keys": k.astype(np.int64), "agreed": a, "bits": bits} for n, k, a, bits in sketch(own)])
            kind = pa.list_(pa.struct([("band", pa.int32()), ("keys", pa.list_(pa.int64())), ("agreed", pa.int32()), ("bits", pa.list_(pa.int64()))]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(bands, kind)], names=["doc", "n_shingles", "node", "bands"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(rows, f"doc {kind}, n_shingles bigint, node bigint, bands array<struct<band:int,keys:array<bigint>,agreed:int,bits:array<bigint>>>")


def _candidates(sets: DataFrame) -> DataFrame:
    """``key``, ``node`` and ``band``: the keys that a set must be compared on, of
    those that several sets have."""
    keys = sets.select("node", F.explode("bands").alias("own")).select("node", "own.band", "own.agreed", F.explode("own.keys").alias("key"))
    shared = stored(keys.groupBy("key").agg(F.count("*").alias("n"), F.min("node").alias("a"), F.max("node").alias("b")).where("a <> b").select("key", "n"), "shared")
    met = keys.join(shared, "key")
    own = Window.partitionBy("node", "band")
    ranked = met.withColumn("rank", F.row_number().over(own.orderBy("n", "key"))).withColumn("met", F.count("*").over(own))
    return stored(ranked.where("rank <= met - agreed + 1").select("key", "node", "band"), "candidates")


def _may_be_similar() -> Column:
    """Whether the sketches of ``one`` and ``two`` differ in no more bits than
    similar sets have shingles that only one of them holds."""
    different = F.aggregate(F.zip_with("one.bits", "two.bits", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, more: n + more)
    return (100 + THRESHOLD) * different <= (100 - THRESHOLD) * (F.col("one.size") + F.col("two.size"))


def similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Of the pairs ``a``, ``b`` of nodes those whose shingle sets are similar.
    Each text is fetched for the pairs that it is in."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            kept, last, one = [], None, None
            for text, other in zip(batch.column(2), batch.column(3), strict=True):
                text, other = text.as_py(), other.as_py()
                if text != last:
                    last, one = text, shingler.set(text)
                two = shingler.set(other)
                both = len(np.intersect1d(one, two, assume_unique=True))
                kept.append(100 * both >= THRESHOLD * (len(one) + len(two) - both))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    first, second = (texts.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return stored(pairs.join(first, "a").join(second, "b").select("a", "b", "text_b", "text_a").mapInArrow(verify, "a bigint, b bigint"), "links")


def _sketched_pairs(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Of the pairs ``a``, ``b`` in a ``band`` those that their sketches don't rule out."""
    one, two = (sketches.select(F.col("node").alias(c), "band", F.struct("size", "bits").alias(name)) for c, name in (("a", "one"), ("b", "two")))
    return pairs.join(one, ["a", "band"]).join(two, ["b", "band"]).where(_may_be_similar()).select("a", "b").distinct()


def _merged(labelled: DataFrame, links: DataFrame) -> DataFrame:
    """The rows with their ``part`` after links have joined parts; what is left
    of them under keys that more than one part has."""
    parts = labelled.select("node", "part").distinct()
    ends = links.join(parts.withColumnsRenamed({"node": "a", "part": "p"}), "a").join(parts.withColumnsRenamed({"node": "b", "part": "q"}), "b")
    joined = stored(connected_components(ends.select(F.col("p").alias("a"), F.col("q").alias("b"))), "joined").withColumnRenamed("node", "part")
    now = stored(labelled.join(joined, "part", "left").select("key", "node", "band", F.coalesce("component", "part").alias("part")), "labelled")
    mixed = now.groupBy("key").agg(F.min("part").alias("x"), F.max("part").alias("y")).where("x <> y").select("key")
    return stored(now.join(mixed, "key", "left_semi"), "mixed")


def _links(candidates: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between similar nodes, enough of them to connect all that are linked at all."""
    leads = stored(candidates.groupBy("key").agg(F.min("node").alias("b")), "leads")
    led = candidates.join(leads, "key").where("node <> b").groupBy("node", "b").agg(F.count("*").alias("n"), F.min("band").alias("band"))
    first = led.groupBy(F.col("node").alias("a")).agg(F.max_by(F.struct("b", "band"), F.struct("n", "b")).alias("lead")).select("a", "lead.*")
    found = [similar(_sketched_pairs(first, sketches), texts)]
    mixed = _merged(candidates.withColumn("part", F.col("node")), found[0])
    while True:
        # In a group of near copies most neighbours are similar, so this soon joins it.
        order = Window.partitionBy("key").orderBy(F.xxhash64("node", F.lit(len(found))))
        near = mixed.select(F.col("node").alias("a"), "part", "band", F.lead(F.struct("node", "part")).over(order).alias("next"))
        near = near.where("part <> next.part").select("a", F.col("next.node").alias("b"), "band").distinct()
        found.append(similar(_sketched_pairs(near, sketches), texts))
        n, apart = found[-1].count(), mixed.select("node").distinct().count()
        if n:
            mixed = _merged(mixed, found[-1])
        if 20 * n <= apart:
            break
    keys = mixed.groupBy("node", "band").agg(F.collect_set("key").alias("keys"))
    full = stored(mixed.join(sketches, ["node", "band"]).join(keys, ["node", "band"]).select("key", "node", "part", "size", "bits", "keys"), "full")
    one, two = (full.select("key", F.struct("node", "part", "size", "bits", "keys").alias(name)) for name in ("one", "two"))
    apart = F.col("one.part") < F.col("two.part")
    # A pair with several keys in common is taken under the smallest one only.
    once = F.array_min(F.array_intersect("one.keys", "two.keys")) == one["key"]
    rest = one.join(two, (one["key"] == two["key"]) & apart & _may_be_similar() & once).select(F.col("one.node").alias("a"), F.col("two.node").alias("b")).distinct()
    return reduce(DataFrame.unionByName, [*found, similar(rest, texts)])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``doc``, ``n_shingles`` and ``component``, the smallest id that
    links of similar documents lead to.

    Texts with equal sets are one node of the graph from the start. A null or
    empty text has no shingles and is linked with nothing."""
    sets = stored(_sketched(docs, id_col, text_col), "sets")
    distinct = stored(sets.where("node is not null").groupBy("node").agg(F.first("n_shingles").alias("size"), F.first("bands").alias("bands")), "distinct")
    candidates = _candidates(distinct)
    sketches = stored(distinct.select("node", "size", F.explode("bands").alias("own")).select("node", "own.band", "size", "own.bits"), "sketches")
    holders = sets.join(candidates.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.min("doc").alias("doc"))
    own = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    texts = stored(own.join(holders, "doc").select("node", "text").dropDuplicates(["node"]), "texts")

    labels = connected_components(_links(candidates, sketches, texts))
    grouped = stored(sets.select("doc", "n_shingles", "node").join(labels, "node", "left").select("doc", "n_shingles", F.coalesce("component", "node").alias("part")), "grouped")
    smallest = stored(grouped.where("part is not null").groupBy("part").agg(F.min("doc").alias("component")), "smallest")
    return grouped.join(smallest, "part", "left").select("doc", "n_shingles", F.coalesce("component", "doc").alias("component"))
