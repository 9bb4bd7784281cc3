"""Packing documents into training sequences with a grouping genetic algorithm.

Documents are tokenized and cut once; only lengths matter from there on. The
short pieces are dealt to islands of a few thousand each. An island evolves a
population of packings: crossover injects whole well-filled sequences of one
parent into another, drops sequences that hold a piece twice, and best-fits the
displaced pieces. Between epochs the combinations of lengths that fill a
sequence exactly migrate to all islands as elites, and pieces of poorly filled
sequences migrate into new islands."""

from __future__ import annotations

import json
import os
import random
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.storage import stored

CAPACITY, END_ID = 1024, 2
#: Pieces per island, packings per population, generations per epoch, epochs, and elites that migrate.
ISLAND, POPULATION, GENERATIONS, EPOCHS, ELITES = 4096, 4, 12, 3, 1000
#: A sequence filled to this share stays as it is after an epoch.
WELL_FILLED = 0.998

#: The split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Stretches between which that pattern always splits.
_CHUNKS = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_MOST_CACHED = 500_000


class ChunkIds(dict):
    """Token ids of stretches of text as little-endian 32-bit bytes, encoded when
    first met. The added tokens of the vocabulary's JSON file, which lies beside
    the ranks, are cut out of a text first and have their own ids."""

    def __init__(self, ranks_path: str):
        import base64

        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        with open(f"{os.path.splitext(ranks_path)[0]}.json", encoding="utf-8") as vocabulary:
            added = {token["content"]: token["id"] for token in json.load(vocabulary)["added_tokens"]}
        self._added = {token: np.uint32(number).astype("<u4").tobytes() for token, number in added.items()}
        self._split = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True))) or '(?!)'})").split

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= _MOST_CACHED:
            self.clear()
        ids = self[chunk] = np.array(self._encode(chunk), dtype="<u4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        parts = self._split(text)  # every second one is an added token
        return b"".join(self._added[part] if i % 2 else b"".join(map(self.__getitem__, _CHUNKS.findall(part))) for i, part in enumerate(parts))


def cut_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    ranks_path: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    with_ids: bool = False,
) -> DataFrame:
    """The pieces of each document's token ids, closed by ``end_id``:
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked
    for, ``ids`` (little-endian 32-bit). Documents over ``capacity`` are cut so
    that all pieces but the first are full. A null or empty text is one piece
    with the end token. Added tokens of the vocabulary keep their ids in a text."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, end = ChunkIds(ranks_path), np.uint32(end_id).astype("<u4").tobytes()
        for batch in batches:
            own, rows = [], []
            for at, text in enumerate(batch.column(1)):
                ids = cache.encode(text.as_py() or "") + end
                bounds = [0, *range(len(ids) // 4 % capacity or capacity, len(ids) // 4 + 1, capacity)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    part = ids[4 * a : 4 * b]
                    own.append(at)
                    rows.append((piece, a, b - a, zlib.crc32(part)) + ((part,) if with_ids else ()))
            if rows:
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(own)), *columns], names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: len(columns) + 1])

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(cut, schema)


Packing = list[list[int]]  # the pieces of each sequence


def best_fit(pieces: list[int], lengths: list[int], capacity: int, packing: Packing) -> Packing:
    """Puts each piece, in the order given, where least space is left over."""
    space = defaultdict(list)
    rooms = 0  # bit s is set if a sequence has s places left
    for number, sequence in enumerate(packing):
        left = capacity - sum(lengths[i] for i in sequence)
        space[left].append(number)
        rooms |= 1 << left
    for i in pieces:
        fitting = rooms >> lengths[i]
        if fitting:
            left = (fitting & -fitting).bit_length() - 1 + lengths[i]
            number = space[left].pop()
            if not space[left]:
                rooms ^= 1 << left
            packing[number].append(i)
        else:
            left, number = capacity, len(packing)
            packing.append([i])
        left -= lengths[i]
        space[left].append(number)
        rooms |= 1 << left
    return packing


def _from_elites(elites: list[list[int]], lengths: list[int]) -> Packing:
    """Sequences made of combinations of lengths that filled others exactly."""
    by_length = defaultdict(list)
    for i, length in enumerate(lengths):
        by_length[length].append(i)
    packing = []
    for elite in elites:
        need = {length: elite.count(length) for length in elite}
        while all(len(by_length[length]) >= n for length, n in need.items()):
            packing.append([by_length[length].pop() for length in elite])
    return packing


def _cross(one: Packing, other: Packing, lengths: list[int], capacity: int, chance: random.Random) -> Packing:
    full = [s for s in other if sum(lengths[i] for i in s) >= WELL_FILLED * capacity]
    injected = [list(s) for s in chance.sample(full, len(full) // 2)]
    taken = {i for s in injected for i in s}
    kept = [list(s) for s in one if taken.isdisjoint(s)]
    placed = taken.union(*kept)
    displaced = sorted((i for i in range(len(lengths)) if i not in placed), key=lambda i: -lengths[i])
    return best_fit(displaced, lengths, capacity, injected + kept)


def evolve(lengths: list[int], capacity: int, elites: list[list[int]], seed: int) -> Packing:
    """The best packing found; stops early once no better one can exist."""
    least, chance = -(-sum(lengths) // capacity), random.Random(seed)
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    fitness = lambda p: (len(p), -sum(sum(lengths[i] for i in s) ** 2 for s in p))
    people = [best_fit(order, lengths, capacity, [])]
    if len(people[0]) > least and elites:
        seeded = _from_elites(elites, lengths)
        placed = {i for s in seeded for i in s}
        people.append(best_fit([i for i in order if i not in placed], lengths, capacity, seeded))
    while len(people) < POPULATION and min(map(len, people)) > least:
        noisy = sorted(order, key=lambda i: -lengths[i] * chance.uniform(0.8, 1.2))
        people.append(best_fit(noisy, lengths, capacity, []))
    for _ in range(GENERATIONS):
        people.sort(key=fitness)
        if len(people[0]) <= least:
            break
        one, other = people[0], chance.choice(people[1:])
        people[-1] = min(_cross(one, other, lengths, capacity, chance), _cross(other, one, lengths, capacity, chance), key=fitness)
    return min(people, key=fitness)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces (a stored table with
    ``length``); no sequence holds over ``capacity`` tokens."""
    schema = pieces.schema.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " ")
    result = f"{schema}, sequence_id bigint, offset bigint, filled bigint, elite array<int>"
    rest, done, elites = pieces.where(F.col("length") < capacity), [], []
    full = pieces.where(F.col("length") >= capacity).select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))

    for epoch in range(EPOCHS):
        count = rest.count()
        if not count:
            break

        def island(batches: Iterator[pa.RecordBatch], epoch: int = epoch, elites: list = elites) -> Iterator[pa.RecordBatch]:
            number = TaskContext.get().partitionId()
            for part, batch in enumerate(batches):
                lengths = batch.column("length").to_pylist()
                packing = evolve(lengths, capacity, elites, seed=number)
                ids, offsets, filled, found = [], [], [], []
                for n, sequence in enumerate(packing):
                    own = [lengths[i] for i in sequence]
                    ids += [(((epoch << 24 | number) << 12 | part) << 20) | n] * len(own)
                    offsets += accumulate(own[:-1], initial=0)
                    filled += [sum(own)] * len(own)
                    found += [sorted(own) if sum(own) == capacity else None] + [None] * (len(own) - 1)
                moved = batch.take(pa.array([i for sequence in packing for i in sequence], pa.int64()))
                new = [pa.array(ids, pa.int64()), pa.array(offsets, pa.int64()), pa.array(filled, pa.int64()), pa.array(found, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays([*moved.columns, *new], names=[*batch.schema.names, "sequence_id", "offset", "filled", "elite"])

        packed = stored(rest.repartition(max(1, round(count / ISLAND))).mapInArrow(island, result), "packed")
        settled = F.col("filled") >= (WELL_FILLED * capacity if epoch < EPOCHS - 1 and count > ISLAND else 0)
        done.append(packed.where(settled).select(*pieces.columns, "sequence_id", "offset"))
        found = packed.where("elite is not null").groupBy("elite").count().orderBy(F.desc("count"), "elite").limit(ELITES)
        elites = [list(row["elite"]) for row in found.collect()]
        rest = packed.where(~settled).select(*pieces.columns)
    for part in done:
        full = full.unionByName(part)
    return full
