"""Repair of conversations: the cheapest edits that give a legal order of roles.

A legal conversation may open with a system turn, and then user and assistant
take turns until the assistant has the last word. The edits form a lattice: a
node is a place between two turns together with the role that came last, and an
edit is an arc with a whole-number cost. An auction finds the shortest ways
through it: a path grows from a node along the arc that is best at the prices of
the nodes ahead; a node whose price is too low for all its arcs raises it, and the
path shrinks. Once all prices have settled, the arcs on shortest ways are the
tight ones, and the alphabetically first way is traced along them."""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.llm.text import SPACES

#: What an edit costs, and a turn that stays without a proper end.
DELETE, REROLE, INSERT, TRUNCATED_STAYS = 3, 2, 2, 1
FAULTS = (None, "truncated", "blank", "duplicate")

START, SYSTEM, USER, ASSISTANT = range(4)  # the role that came last
_INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: The role that may always follow, and the cost of ending after each role by inserts alone.
_NEXT = (USER, USER, ASSISTANT, USER)
_ENDING = (0, 2 * INSERT, INSERT, 0)


def _follows(last: int, role: int) -> bool:
    return role == _NEXT[last] or (last == START and role == SYSTEM)


def _arcs(turns: bytes, node: int) -> list[tuple[int, str, int]]:
    """Cost, letter and end of the edits at a node, letters in order. A turn is
    its fault times four plus its role; a node is its place times four plus the
    role that came last."""
    at, last = divmod(node, 4)
    insert = (INSERT, "I", 4 * at + _NEXT[last])
    if at == len(turns):
        return [insert]
    fault, role = divmod(turns[at], 4)
    delete = (DELETE, "D", node + 4)
    if fault > 1:  # blank and repeated turns have to go
        return [delete, insert]
    keep = [(fault * TRUNCATED_STAYS, "K", 4 * at + 4 + role)] if _follows(last, role) else []
    return [delete, insert, *keep, (REROLE + fault * TRUNCATED_STAYS, "R", 4 * at + 4 + _NEXT[last])]


def _settle(turns: bytes) -> array:
    """The price of each node: what the cheapest way from it to the end costs."""
    end = 4 * len(turns)
    prices = array("q", bytes(8 * end)) + array("q", _ENDING)
    settled = bytearray(end) + b"\1\1\1\1"
    for origin in range(end - 1, -1, -1):
        path = [] if settled[origin] else [origin]
        while path:
            node = path[-1]
            cost, ahead = min((cost + prices[ahead], ahead) for cost, _, ahead in _arcs(turns, node))
            if prices[node] < cost:
                prices[node] = cost
                if len(path) > 1:
                    path.pop()
            elif settled[ahead]:
                break
            else:
                path.append(ahead)
        for node in path:
            settled[node] = 1
    return prices


def cheapest_edits(turns: bytes) -> str:
    """The letters of the cheapest edits, in order: Delete, Insert, Keep, Rerole.
    Of several cheapest ways it is the alphabetically first."""
    prices, node, out = _settle(turns), START, []
    while node < 4 * len(turns) or prices[node]:
        letter, node = next((letter, ahead) for cost, letter, ahead in _arcs(turns, node) if prices[node] == cost + prices[ahead])
        out.append(letter)
    return "".join(out)


_EDITS = pa.schema([("turn", pa.int64()), ("edit", pa.string()), ("cost", pa.int32()), ("fault", pa.string()), ("role_before", pa.string()), ("role", pa.string()), ("text", pa.string())])


class _Conversation:
    """Applies the edits of one conversation to its turns as they come."""

    def __init__(self, conv: object, search: Callable[[bytes], str]):
        self.conv, self.search = conv, search
        self.turns, self.edits, self.at, self.place, self.last = bytearray(), None, 0, 0, START

    def inserts(self) -> Iterator[tuple]:
        if self.edits is None:
            self.edits = self.search(bytes(self.turns))
        while self.edits[self.at : self.at + 1] == "I":
            self.at, self.last = self.at + 1, _NEXT[self.last]
            yield self.conv, None, "I", INSERT, None, None, self._role(), ""

    def _role(self) -> str:
        return "assistant" if self.last == ASSISTANT else "user"

    def edit(self, turn: int | None, role: str, text: str) -> Iterator[tuple]:
        yield from self.inserts()
        letter, (fault, own) = self.edits[self.at], divmod(self.turns[self.place], 4)
        self.at, self.place = self.at + 1, self.place + 1
        new, cost = role, DELETE if letter == "D" else fault * TRUNCATED_STAYS
        if letter == "K":
            self.last = own
        elif letter == "R":
            self.last = _NEXT[self.last]
            new, cost = self._role(), cost + REROLE
        yield self.conv, turn, letter, cost, FAULTS[fault], role, new, text


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The edits of each conversation, a row each: ``conv``, ``turn``, ``edit``
    (K, R, D or I), ``cost``, ``fault``, ``role_before``, ``role`` and ``text``.
    Without the rows of deleted turns they are the repaired conversation.

    Turns are ordered by number, those without one first; of turns that share a
    number the order is fixed by their content. A turn's first fault counts: blank
    (no text), duplicate (role and text came before) or truncated (the text does not
    end in ``.``, ``!`` or ``?``). A null role or text counts as empty, and rows
    without a conversation form one. An inserted turn has an empty text.

    The rows of a conversation lie together and in order. Its turns pass through
    one task in a stream, twice: first without their texts, to find the edits,
    then with them. A few dozen bytes a turn are held in between."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    own = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    own = own.withColumns({"one": F.xxhash64("role", "text"), "two": F.xxhash64(F.lit(2), "role", "text")})
    end = F.right(F.expr(r"rtrim(' \t\n\u000b\f\r', text)"), F.lit(1))
    marks = own.select(
        "conv", "turn", "one", "two", (~F.col("text").rlike(SPACES.replace("[", "[^", 1))).alias("blank"), (~end.isin(".", "!", "?")).alias("truncated"),
        F.coalesce(*(F.when(F.substring("role", 1, 1) == letter, number) for letter, number in _INITIALS.items()), F.lit(START)).alias("initial"),
    )
    before = Window.partitionBy("conv", "one", "two").orderBy(F.asc_nulls_first("turn"))
    fault = F.when(F.col("blank"), 2).when(F.row_number().over(before) > 1, 3).otherwise(F.col("truncated").cast("int"))
    marks = marks.select("conv", F.lit(0).alias("pass"), "turn", "one", "two", (4 * fault + F.col("initial")).alias("mark"), F.lit("").alias("role"), F.lit("").alias("text"))
    full = own.select("conv", F.lit(1).alias("pass"), "turn", "one", "two", F.lit(0).alias("mark"), "role", "text")
    # Copies of a turn sort by mark, so the first one is not the duplicate.
    ordered = marks.unionByName(full).repartition("conv").sortWithinPartitions("conv", "pass", F.asc_nulls_first("turn"), "one", "two", "mark")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, out = None, []
        known = lru_cache(100_000)(cheapest_edits)
        search = lambda turns: known(turns) if len(turns) <= 32 else cheapest_edits(turns)
        for batch in batches:
            for conv, second, turn, mark, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if now is None or conv != now.conv:
                    out += now.inserts() if now else ()
                    now = _Conversation(conv, search)
                if second:
                    out += now.edit(turn, role, text)
                else:
                    now.turns.append(mark)
            yield _batch(out, batch.schema.field(0))
            out = []
        if now:
            yield _batch(list(now.inserts()), batch.schema.field(0))

    kind = own.schema["conv"].dataType.simpleString()
    fields = "turn bigint, edit string, cost int, fault string, role_before string, role string, text string"
    return ordered.select("conv", "pass", "turn", "mark", "role", "text").mapInArrow(edit, f"conv {kind}, {fields}")


def _batch(rows: list[tuple], first: pa.Field) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * (1 + len(_EDITS))
    schema = pa.schema([first, *_EDITS])
    return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(columns, schema, strict=True)], schema=schema)


class _Report:
    def __init__(self, conv: object):
        self.conv, self.first, self.latest, self.numbers, self.before = conv, None, None, 0, None
        self.counts, self.illegal, self.cost, self.audit, self.digest, self.between = dict.fromkeys(FAULTS, 0), 0, 0, bytearray(), hashlib.sha256(), ""

    def add(self, turn: int | None, edit: str, cost: int, fault: str | None, before: str | None, role: str, text: str) -> None:
        if edit != "I":
            self.counts[fault] += 1
            self.illegal += self.before is not None and self.before + before[:1] not in ("su", "ua", "au")
            self.before = before[:1]
        if turn is not None and turn != self.latest:
            self.first = turn if self.first is None else self.first
            self.latest, self.numbers = turn, self.numbers + 1
        if edit != "D":
            self.digest.update(f"{self.between}{role}:{text}".encode("utf-8", "surrogatepass"))
            self.between = "\n"
        self.cost += cost
        self.audit += edit.encode()

    def row(self) -> tuple:
        gaps = self.latest - self.first + 1 - self.numbers if self.numbers else 0
        faults = (self.counts[fault] for fault in ("blank", "duplicate", "truncated"))
        return self.conv, gaps, *faults, self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest()


def repair_report(edits: DataFrame) -> DataFrame:
    """A row for each conversation of ``repair_conversations``: missing turn
    numbers (``gaps``), turns with each fault, neighbours whose roles may not follow
    each other (``illegal``), ``cost``, the letters of all edits (``audit``) and the
    SHA-256 of the repaired lines ``role:text``.

    Reads the edits in the order in which they are made, so it has to be given
    them as they are, not shuffled or read back from files."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, schema = None, None
        for batch in batches:
            done = []
            schema = pa.schema([batch.schema.field(0), *((n, pa.int64()) for n in numbers), ("audit", pa.string()), ("repaired_sha256", pa.string())])
            for conv, *edit in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if now is None or conv != now.conv:
                    done += [now.row()] if now else []
                    now = _Report(conv)
                now.add(*edit)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done, strict=True), schema, strict=True)], schema=schema)
        if now:
            yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(now.row(), schema, strict=True)], schema=schema)

    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    kind = edits.schema["conv"].dataType.simpleString()
    return edits.mapInArrow(report, f"conv {kind}, {', '.join(f'{n} bigint' for n in numbers)}, audit string, repaired_sha256 string")
