"""Passages that repeat across documents, found through compact windows.

The shingles of a text get several min-hashes. For each of them the Cartesian
tree over the hash values groups all stretches of text with the same minimum:
the node of that minimum spans a compact window (left, right) around it. A
passage repeated in another document has the same minima there. Windows whose
minimum no other document has are dropped. A single minimum may also stand elsewhere
in other surroundings, so windows of two hashes that overlap are then paired, and
documents are joined on equal pairs. All holders of a pair are compared with the
first one, shingle by shingle. Those that share no passage with it around the two
minima, as when only a common line holds both, can share one with each other only
where they depart from the first one. So they are joined anew on the shingles that
stand there, until no two agree. Copies of a whole text are told by its hash and
take no part in this."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.shingles import Shingler, mix
from roadrisk.llm.storage import stored

#: Min-hashes, fewest words of a passage and least similarity.
HASHES, LEAST_WORDS, SIMILARITY = 4, 50, 0.8
_LOW = np.uint64(0xFFFF)


def compact_windows(values: np.ndarray, least: int) -> np.ndarray:
    """(left, centre, right) of the nodes of the Cartesian tree that span at
    least ``least`` values; ends are included.

    The low bits of the values give way to noise, so that equal values, as in a
    text that repeats a few words, are split at random and not one by one."""
    values = (values & ~_LOW) | (mix(np.arange(len(values), dtype=np.uint64)) & _LOW)
    out, todo = [], [(0, len(values))]
    while todo:
        left, end = todo.pop()
        if end - left >= least:
            centre = left + int(values[left:end].argmin())
            out.append((left, centre, end - 1))
            todo.append((left, centre))
            todo.append((centre + 1, end))
    return np.array(out, dtype=np.int32).reshape(-1, 3)


def paired_windows(windows: np.ndarray, keys: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and (left, right, first minimum, last minimum) of the stretches that
    windows of two hashes have in common, if they hold both minima and at least
    ``least`` shingles.
    ``windows`` has the columns hash, left, centre, right. Each hash is paired with
    every other: exact repeats agree on all pairs, and of passages at the least
    similarity 97% agree on two of four hashes."""
    order = np.lexsort((windows[:, 2], windows[:, 0]))
    windows, keys = windows[order], keys[order]
    bounds = np.searchsorted(windows[:, 0], np.arange(HASHES + 1))
    joint, spans = [np.zeros(0, dtype=np.uint64)], [np.zeros((0, 4), dtype=np.int32)]
    for a, b in combinations(range(HASHES), 2):
        one = np.arange(bounds[a], bounds[b])
        centres = windows[bounds[b] : bounds[b + 1], 2]
        first = np.searchsorted(centres, windows[one, 1])
        n = np.searchsorted(centres, windows[one, 3], side="right") - first
        i = np.repeat(one, n)
        j = bounds[b] + np.arange(len(i)) + np.repeat(first - np.cumsum(n) + n, n)
        left, right = np.maximum(windows[i, 1], windows[j, 1]), np.minimum(windows[i, 3], windows[j, 3])
        one_centre, other_centre = windows[i, 2], windows[j, 2]
        fits = (left <= one_centre) & (one_centre <= right) & (right - left + 1 >= least)
        joint.append(mix(keys[i[fits]] + mix(keys[j[fits]])))
        spans.append(np.column_stack([left, right, np.minimum(one_centre, other_centre), np.maximum(one_centre, other_centre)])[fits])
    return np.concatenate(joint), np.concatenate(spans)


#: What is known of a stretch that two documents share.
MATCH = ("left", "right", "left2", "right2")
#: A holder of a pair of windows: the stretch, and the places of the minima in it.
HOLDER = ("key", "left", "right", "low", "high")


#: A compact window: the hash, its minimum, and its place.
WINDOW = ("hash", "minimum", "left", "centre", "right")


def _windows(docs: DataFrame, id_col: str, text_col: str, least: int) -> DataFrame:
    """``doc`` and ``WINDOW`` of the compact windows of each text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            own, minima, places = [], [], []
            for at, text in enumerate(batch.column(1)):
                shingles = shingler.windows(shingler.words(text.as_py()))
                for number in range(HASHES if len(shingles) >= least else 0):
                    values = mix(shingles + np.uint64(number << 32))
                    found = compact_windows(values, least)
                    own.append(np.full(len(found), at))
                    minima.append(values[found[:, 1]].view(np.int64))
                    places.append(np.column_stack([np.full(len(found), number, dtype=np.int32), found]))
            if own:
                number, *place = np.concatenate(places).T.copy()
                columns = [batch.column(0).take(pa.array(np.concatenate(own))), *map(pa.array, (number, np.concatenate(minima), *place))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc", *WINDOW])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(rows, f"doc {kind}, hash int, minimum bigint, left int, centre int, right int")


def _pairs_of_windows(windows: DataFrame, least: int) -> DataFrame:
    """``doc`` and ``HOLDER`` of the paired windows of each text. A text has fewer
    windows than words, so they fit into a row as the text does."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, keys, spans = [], [], []
            for at, found in enumerate(batch.column(1)):
                columns = {name: found.values.field(name).to_numpy() for name in WINDOW}
                places = np.column_stack([columns[name] for name in ("hash", "left", "centre", "right")])
                joint, stretches = paired_windows(places, columns["minimum"].view(np.uint64), least)
                own.append(np.full(len(joint), at))
                keys.append(joint.view(np.int64))
                spans.append(stretches)
            if own:
                columns = [batch.column(0).take(pa.array(np.concatenate(own))), pa.array(np.concatenate(keys)), *map(pa.array, np.concatenate(spans).astype(np.int32).T.copy())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc", *HOLDER])

    kind = windows.schema["doc"].dataType.simpleString()
    by_doc = windows.groupBy("doc").agg(F.collect_list(F.struct(*WINDOW)).alias("windows"))
    return by_doc.mapInArrow(rows, f"doc {kind}, key bigint, left int, right int, low int, high int")


def _held_by_several(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key stands in more than one document."""
    several = rows.groupBy(key).agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first <> last")
    return rows.join(several.select(key), key, "left_semi")


def _copies(docs: DataFrame, id_col: str, text_col: str, least_words: int) -> DataFrame:
    """``doc``, ``source`` and number of ``words`` of the texts that equal an
    earlier document's, by 128 bits of hashes."""
    text = F.col(text_col)
    hashed = docs.where(F.length(text) >= 2 * least_words - 1).select(F.col(id_col).alias("doc"), F.xxhash64(text).alias("one"), F.xxhash64(F.lit("copy"), text).alias("two"))
    first = hashed.groupBy("one", "two").agg(F.min("doc").alias("source"), F.max("doc").alias("last")).where("source <> last").drop("last")
    found = stored(hashed.join(first, ["one", "two"]).where("doc <> source").dropDuplicates(["doc"]), "equal-texts")
    # Words are counted in one text of each group only.
    words = docs.select(F.xxhash64(text).alias("one"), F.xxhash64(F.lit("copy"), text).alias("two"), F.col(id_col).alias("source"), text.alias("text"))
    words = words.join(found.select("one", "two", "source").distinct(), ["one", "two", "source"], "left_semi").dropDuplicates(["one", "two"])
    words = words.select("one", "two", F.regexp_count("text", F.lit(r"[^ \t-\r]+")).cast("bigint").alias("words")).where(F.col("words") >= least_words)
    return found.join(words, ["one", "two"]).select("doc", "source", "words")


#: Least hits for each miss in either text. Stretches with the first pair may be
#: too unlike; those with any other pair have four of five shingles in common.
_HITS = ((4, 4), (8, 8), (6, 12), (12, 6), (5, 20), (20, 5), (4, 1 << 30), (1 << 30, 4))


def _longest(hits: np.ndarray, least_hits: int) -> tuple[int, int]:
    """The longest stretch (end excluded) from a hit to a hit that has at least
    ``least_hits`` hits for each miss."""
    places = np.flatnonzero(hits)
    if not len(places):
        return 0, 0
    sums = np.cumsum(np.where(hits, 1, -least_hits))[places]
    first = np.searchsorted(-np.minimum.accumulate(sums - 1), -sums)
    best = int((places - places[first]).argmax())
    return int(places[first[best]]), int(places[best]) + 1


def _held(numbers: np.ndarray, size: int) -> np.ndarray:
    """For each number below ``size`` whether it is among ``numbers``."""
    held = np.zeros(size, dtype=bool)
    held[numbers] = True
    return held


def _alike(a: np.ndarray, b: np.ndarray, free: np.ndarray, least: int, size: int) -> tuple[int, int, int, int, float] | None:
    """The longest stretches of ``a`` and ``b`` that are similar enough, and their
    similarity. Both hold numbers below ``size``."""
    hits, out = _held(b, size)[a] & free, None
    for own, other in _HITS:
        i, j = _longest(hits, own)
        k, n = _longest(_held(a[i:j], size)[b], other) if j - i >= least else (0, 0)
        if n - k >= least:
            x, y = _held(a[i:j], size), _held(b[k:n], size)
            both = int((x & y).sum())
            similarity = both / (int(x.sum()) + int(y.sum()) - both)
            if similarity >= SIMILARITY and (out is None or j - i > out[1] - out[0]):
                out = i, j, k, n, similarity
        if own == other == 4 and (out or n - k < least):
            break  # no other pair gives a longer one
    return out


def repeated_stretches(one: np.ndarray, two: np.ndarray, matches: np.ndarray, least: int) -> list[tuple[int, int, int, int, float]]:
    """Verified passages of two documents, from the stretches that they may share
    (columns ``MATCH``): start and end (excluded) in each, counted in shingles,
    and similarity. The widest stretches come first."""
    out: list[tuple] = []
    different, numbers = np.unique(np.concatenate([one, two]), return_inverse=True)
    one, two = numbers[: len(one)], numbers[len(one) :]
    free = _held(two, len(different))[one]  # shared shingles that no passage found so far holds
    shared = np.concatenate([[0], np.cumsum(free)])
    matches = matches[(matches[:, 1] < len(one)) & (matches[:, 3] < len(two))]
    left, right, left2, right2 = matches.T
    for m in np.lexsort((left2, left, left - right)):
        start, end, start2, end2 = int(left[m]), int(right[m]) + 1, int(left2[m]), int(right2[m]) + 1
        # Four of five shingles of a dense stretch are shared.
        if 5 * (shared[end] - shared[start]) < 4 * least:
            continue
        alike = _alike(one[start:end], two[start2:end2], free[start:end], least, len(different))
        if alike:
            i, j, k, n, similarity = alike
            found = (start + i, start + j, start2 + k, start2 + n, similarity)
            if not any(f[0] < found[1] and found[0] < f[1] for f in out):
                out.append(found)
                free[found[0] : found[1]] = False
                shared[1:] = np.cumsum(free)
    return sorted(out)


#: How many shingles further on the next mark may stand: a word that was taken out,
#: changed or put in alters 4 or 5, and two words in a row 6.
_FURTHER = (0, 4, 5, 6)


def departures(one: np.ndarray, two: np.ndarray, left: np.ndarray, right: np.ndarray, at: np.ndarray, at2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks of the places nearest to ``at`` where ``one`` departs from ``two``, whose
    place ``at2`` has the same shingle, between ``left`` and ``right``: for each mark
    the number of its place in ``at``, and the mark.

    A text that shares a passage around ``at`` with ``one``, but not with ``two``, has
    one of these marks as well. On each side they are the end of the equal run, the next
    shingle that ``two`` lacks, and as that may be a changed word, those behind it."""
    rows, marks = [], []

    def mark(which: np.ndarray, places: np.ndarray, distance: bool) -> None:
        inside = (left[which] <= places) & (places <= right[which])
        which, places = which[inside], places[inside]
        rows.append(which)
        marks.append(mix(one[places] + mix((places - at[which]).astype(np.uint64))) if distance else mix(one[places]))

    every, beyond = np.arange(len(at)), np.full(max(_FURTHER) + 1, len(one))
    new = np.concatenate([beyond, np.flatnonzero(~np.isin(one, two)), beyond])
    new[: len(beyond)] = -1
    after = np.searchsorted(new, at)
    for step in _FURTHER:
        mark(every, new[after + step], False)
        mark(every, new[after - 1 - step], False)
    shift = at2 - at
    for ahead in np.unique(shift).tolist():
        which, start, end = np.flatnonzero(shift == ahead), max(0, -ahead), min(len(one), len(two) - ahead)
        ends = np.concatenate([[start - 1], start + np.flatnonzero(one[start:end] != two[start + ahead : end + ahead]), [end]])
        after = np.searchsorted(ends, at[which])
        for step in (-1, 0):
            mark(which, ends[after + step], True)
    return np.concatenate(rows), np.concatenate(marks)


PASSAGE = ("start_word", "end_word", "source_start", "source_end", "similarity")
_PASSAGES = pa.list_(pa.struct([(name, pa.float64() if name == "similarity" else pa.int64()) for name in PASSAGE]))
_HOLDERS = pa.list_(pa.struct([(name, pa.int64() if name == "key" else pa.int32()) for name in HOLDER]))


def _longest_passages(verified: list[DataFrame]) -> DataFrame:
    """A row per passage; of those of two documents that overlap the longest stays."""
    every = reduce(DataFrame.unionByName, verified).where(F.size("passages") > 0)
    every = every.groupBy("doc", "source").agg(F.array_distinct(F.flatten(F.collect_list("passages"))).alias("passages"))
    ordered = "array_sort(passages, (a, b) -> int(sign((b.end_word - b.start_word) - (a.end_word - a.start_word)) * 2 + sign(a.start_word - b.start_word)))"
    overlaps = "exists(kept, k -> k.start_word < p.end_word and p.start_word < k.end_word)"
    longest = f"aggregate({ordered}, slice(passages, 1, 0), (kept, p) -> if({overlaps}, kept, concat(kept, array(p))))"
    return every.select("doc", "source", F.explode(F.expr(longest)).alias("passage")).select("doc", "source", "passage.*")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """One row per passage of at least ``least_words`` words that another
    document has too: ``doc``, ``start_word``, ``end_word`` (excluded), the first
    document that holds it (``source``, ``source_start``, ``source_end``) and
    ``similarity`` of the shingle sets. Null, empty and shorter texts have none;
    of rows that share an id one is compared. A copy of a whole text has one row,
    whose source is the first document with that text."""
    width = Shingler().width
    least = max(1, least_words - width + 1)
    docs = docs.where(F.col(id_col).isNotNull())
    copies = stored(_copies(docs, id_col, text_col, least_words), "copies")
    windows = stored(_windows(docs, id_col, text_col, least), "windows")
    shared = _held_by_several(windows, "minimum").join(copies, "doc", "left_anti")
    pairs_of_windows = stored(_pairs_of_windows(shared, least), "pairs")
    paired = stored(_held_by_several(pairs_of_windows, "key").select("doc", *HOLDER), "paired")
    kind = docs.schema[id_col].dataType.simpleString()
    concerned = paired.select("doc").distinct()
    texts = stored(docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).join(concerned, "doc", "left_semi").dropDuplicates(["doc"]), "texts")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            passages, left_over = [], [np.zeros((0, len(HOLDER)), dtype=np.int64)]
            for itself, found, text, other in zip(pc.equal(batch.column(0), batch.column(1)).to_pylist(), *(batch.column(i) for i in (2, 3, 4)), strict=True):
                one, two = (shingler.windows(shingler.words(t.as_py())) for t in (text, other))
                columns = {name: found.values.field(name).to_numpy().astype(np.int64) for name in {*MATCH, *HOLDER, "low2"}}
                shared = [] if itself else repeated_stretches(one, two, np.unique(np.column_stack([columns[name] for name in MATCH]), axis=0), least)
                passages.append([(a, b + width - 1, c, d + width - 1, s) for a, b, c, d, s in shared])
                open_ = np.ones(len(columns["key"]), dtype=bool)
                for a, b, *_ in shared:
                    open_ &= (columns["low"] < a) | (b <= columns["high"])
                rest = np.column_stack([columns[name][open_] for name in HOLDER])
                if len(rest):
                    rows, marks = departures(one, two, *(columns[name][open_] for name in ("left", "right", "low", "low2")))
                    rest = rest[rows]
                    # A sum, so that the order in which marks are met makes no difference.
                    rest[:, 0] += marks.view(np.int64)
                left_over.append(rest)
            ends, rest = np.cumsum([len(r) for r in left_over]), np.concatenate(left_over)
            holders = pa.StructArray.from_arrays([pa.array(rest[:, i], field.type) for i, field in enumerate(_HOLDERS.value_type)], fields=list(_HOLDERS.value_type))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([[dict(zip(PASSAGE, row, strict=True)) for row in rows] for rows in passages], _PASSAGES), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), holders)],
                names=["doc", "source", "passages", "left_over"],
            )

    result = f"doc {kind}, source {kind}, passages array<struct<start_word: bigint, end_word: bigint, source_start: bigint, source_end: bigint, similarity: double>>, left_over array<struct<key: bigint, left: int, right: int, low: int, high: int>>"
    place, holders, verified = F.struct("doc", "left", "right", "low"), paired, []
    while True:
        first = holders.groupBy("key").agg(F.min(place).alias("first"), F.max("doc").alias("last")).where("first.doc <> last")
        # The first holder's document may have the pair at other places too.
        matches = holders.join(first.select("key", "first"), "key").where("(doc, left, right, low) <> (first.doc, first.left, first.right, first.low)")
        found = F.collect_list(F.struct(*HOLDER, *(F.col(f"first.{name}").alias(f"{name}2") for name in ("left", "right", "low"))))
        pairs = matches.groupBy("doc", F.col("first.doc").alias("source")).agg(found.alias("matches"))
        both = pairs.join(texts, "doc").join(texts.select(F.col("doc").alias("source"), F.col("text").alias("other")), "source")
        compared = stored(both.select("doc", "source", "matches", "text", "other").mapInArrow(verify, result), "compared")
        verified.append(compared.select("doc", "source", "passages"))
        rest = compared.select("doc", F.explode("left_over").alias("holder")).select("doc", "holder.*").distinct()
        holders = stored(_held_by_several(rest, "key").select("doc", *HOLDER), "holders")
        if holders.isEmpty():
            break
    whole = copies.select("doc", "source", F.lit(0).cast("bigint").alias("start_word"), F.col("words").alias("end_word"), F.lit(0).cast("bigint").alias("source_start"), F.col("words").alias("source_end"), F.lit(1.0).alias("similarity"))
    return _longest_passages(verified).unionByName(whole)
