"""Repairs the turns of conversations at the least cost, and says what was done.

A conversation should have an optional system turn and then user and assistant
turns by turns, ending with the assistant. Turns can be kept, given another
role, deleted or inserted; blank and repeated ones must go. Of the cheapest
repairs, the one whose list of edits comes first in the alphabet is taken.

The search looks at one byte per turn. For a turn, a table gives the cost and the
edits that lead from one state (what stands before) to another. Two stretches of
turns join into one: for each pair of outer states the cheapest state between
them is kept, and equal costs are settled by the rank of the first stretch's
edits. Ranks of the longer stretch follow from the pairs of ranks of its halves,
so each round ranks edit lists twice as long. The states between then lead back
down from the whole to every turn. All conversations of a task are searched at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import rows, stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
WHITE = " \t\n\x0b\x0c\r"

# What stands before a turn: nothing, a system, a user or an assistant turn. Turns have the same classes, 0 being any other role.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
FOLLOWERS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
# The turn that an insertion or a new role gives after each state.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

# A turn's code is its role class plus four times its fault; two more codes end a conversation and fill up a block.
NO_FAULT, BLANK, DUPLICATE, TRUNCATED = range(4)
END, FILL = 16, 17
BLOCK = 1 << 16
_NEVER = 1 << 50


def _edits(code: int, state: int) -> Iterator[tuple[int, str, int]]:
    """(cost, edits, next state) of all ways past a turn, up to a full round of insertions before it."""
    if code == FILL:
        yield 0, "", state
        return
    role, fault = code % 4, code // 4
    for inserted in range(4):
        spent, before = inserted * COSTS[INSERT], INSERT * inserted
        if code == END:
            if state in (START, ASSISTANT):
                yield spent, before, START
        else:
            yield spent + COSTS[DELETE], before + DELETE, state
            if fault not in (BLANK, DUPLICATE):
                extra = TRUNCATED_COST * (fault == TRUNCATED)
                yield spent + COSTS[REROLE] + extra, before + REROLE, NEXT[state]
                if role in FOLLOWERS[state]:
                    yield spent + extra, before + KEEP, role
        state = NEXT[state]


def _tables() -> tuple[np.ndarray, np.ndarray, dict]:
    cost, rank, edits = np.full((18, 4, 4), _NEVER), np.full((18, 4, 4), 3, np.int8), {}
    for code in range(18):
        for state in range(4):
            best = {}
            for spent, names, after in _edits(code, state):
                best[after] = min(best.get(after, (_NEVER, "")), (spent, names))
            for place, (names, after, spent) in enumerate(sorted((e, a, c) for a, (c, e) in best.items())):
                cost[code, state, after], rank[code, state, after], edits[code, state, after] = spent, place, names
    return cost, rank, edits


_COST, _RANK, _EDITS = _tables()
_INSERTED = np.zeros((18, 4, 4), np.int64)
_LETTER = np.zeros((18, 4, 4), np.uint8)
for _key, _names in _EDITS.items():
    _INSERTED[_key] = _names.count(INSERT)
    _LETTER[_key] = ord(_names[-1]) if _names.strip(INSERT) else ord("\n")


def _joined(cost: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each two neighbouring stretches as one: cost and rank by outer states, and the best state between."""
    first, second = slice(0, None, 2), slice(1, None, 2)
    total = np.minimum(cost[first, :, :, None] + cost[second, None, :, :], _NEVER)
    between = np.argmin(total * 4 + rank[first, :, :, None], axis=2)
    least = np.take_along_axis(total, between[:, :, None, :], 2)[:, :, 0, :]
    before = np.take_along_axis(rank[first], between, 2)
    after = np.take_along_axis(rank[second], between, 1)
    pair = before * 4 + after + 16 * (least >= _NEVER)
    return least, (pair[:, :, None, :] < pair[:, :, :, None]).sum(3).astype(np.int8), between.astype(np.int8)


def _doubled(cost: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Joins stretches until one is left; also returns the states between, shortest stretches first."""
    pointers = []
    while len(cost) > 1:
        if len(cost) % 2:
            cost, rank = np.concatenate([cost, _COST[FILL:]]), np.concatenate([rank, _RANK[FILL:]])
        cost, rank, between = _joined(cost, rank)
        pointers.append(between)
    return cost[0], rank[0], pointers


def _states(pointers: list[np.ndarray], n: int, first: int, last: int) -> np.ndarray:
    """The states before, between and after ``n`` stretches on the best way from ``first`` to ``last``."""
    states = np.array([first, last])
    for between in reversed(pointers):
        split = np.empty(2 * len(between) + 1, np.int64)
        split[::2], split[1::2] = states[:len(between) + 1], between[np.arange(len(between)), states[:len(between)], states[1:len(between) + 1]]
        states = split
    return states[:n + 1]


def best_states(codes: np.ndarray) -> np.ndarray:
    """The state before each turn, and after the last, on the best way through whole conversations.

    Long inputs are searched in blocks, first for the states between blocks and then within each.
    """
    if len(codes) <= BLOCK:
        return _states(_doubled(_COST[codes], _RANK[codes])[2], len(codes), START, START)
    blocks = [codes[i:i + BLOCK] for i in range(0, len(codes), BLOCK)]
    tops = [_doubled(_COST[b], _RANK[b])[:2] for b in blocks]
    ends = _states(_doubled(*(np.stack(x) for x in zip(*tops)))[2], len(blocks), START, START)
    inner = [_states(_doubled(_COST[b], _RANK[b])[2], len(b), ends[i], ends[i + 1])[:-1] for i, b in enumerate(blocks)]
    return np.concatenate([*inner, [START]])


def cheapest_edits(codes: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Cost and edits of each conversation; ``codes`` has an ``END`` after each."""
    states = best_states(codes)
    way = codes, states[:-1], states[1:]
    ends = np.flatnonzero(codes == END)
    spent = np.concatenate([[0], np.cumsum(_COST[way])])[ends + 1]
    last = np.cumsum(_INSERTED[way] + 1) - 1
    text = np.full(last[-1] + 1 if len(last) else 0, ord(INSERT), np.uint8)
    text[last] = _LETTER[way]
    return np.diff(spent, prepend=0), text.tobytes().split(b"\n")[:-1]


# Spark side --------------------------------------------------------------------------------

def _marked(turns: DataFrame, id_column: str) -> DataFrame:
    """Turns as ``id, turn, role, text`` with the hash of role and text that puts equal turns in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select(F.col(id_column).alias("id"), F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"),
                        F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text))).alias("hash"))


def _codes(marked: DataFrame) -> DataFrame:
    """Per conversation, turn number and text: the code without repeats, how often it occurs, and whether it is the first such text."""
    seen = F.rtrim("text", F.lit(WHITE))
    role = F.coalesce(*[F.when(F.startswith("role", F.lit(letter)), F.lit(code)) for letter, code in
                        (("s", SYSTEM), ("u", USER), ("a", ASSISTANT))], F.lit(0))
    fault = F.when(seen == "", BLANK).when(F.right(seen, F.lit(1)).isin(".", "!", "?"), NO_FAULT).otherwise(TRUNCATED)
    # Repeats of one turn become one row before any shuffle, so no text gathers in one task.
    found = stored(marked.select("id", "turn", "hash", (role + 4 * fault).cast("int").alias("code"))
                   .groupBy("id", "turn", "hash", "code").agg(F.count(F.lit(1)).alias("n")), "turn_codes")
    number = F.coalesce("turn", F.lit(-1 << 63))
    first = found.groupBy(F.col("id").alias("of"), F.col("hash").alias("same")).agg(F.min(number).alias("first"))
    return (found.join(first, F.col("id").eqNullSafe(F.col("of")) & (F.col("hash") == F.col("same")) & (number == F.col("first")), "left")
            .select("id", "turn", "hash", "code", "n", F.col("same").isNotNull().alias("new")))


def _changes(column: pa.Array, last: Sequence) -> np.ndarray:
    """Where a column differs from the row before; ``last`` holds the value before the first row, if any."""
    if not len(column):
        return np.zeros(0, bool)
    before, here = column.slice(0, len(column) - 1), column.slice(1)
    differ = pc.or_(pc.fill_null(pc.not_equal(here, before), False), pc.xor(pc.is_null(here), pc.is_null(before)))
    return np.concatenate([[not last or last[0] != column[0].as_py()], differ.to_numpy(zero_copy_only=False)])


class _Gathered:
    """Conversations read so far: a byte for each turn, and a few numbers for each conversation."""

    def __init__(self):
        self.ids, self.codes, self.first, self.last, self.distinct = [], [], [], [], []

    def add(self, batch: pa.RecordBatch, new: np.ndarray, new_turn: np.ndarray) -> None:
        code, n, first = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("code", "n", "new"))
        copies = np.repeat(np.where(code // 4 == BLANK, code, code % 4 + 4 * DUPLICATE), n)
        at = np.cumsum(n) - n
        copies[at[first]] = code[first]
        turn, known = pc.fill_null(batch.column("turn"), 0).to_numpy(zero_copy_only=False), pc.is_valid(batch.column("turn")).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(new)
        for start, stop in zip([0, *starts], [*starts, len(new)]):
            if start < stop:
                if new[start]:
                    self.ids.append(batch.column("id")[start])
                    self.codes.append([])
                    self.first.append(None)
                    self.last.append(None)
                    self.distinct.append(0)
                self.codes[-1].append(copies[at[start]:at[stop] if stop < len(at) else len(copies)].astype(np.uint8))
                numbers = turn[start:stop][known[start:stop]]
                if len(numbers):
                    self.first[-1] = int(numbers[0]) if self.first[-1] is None else self.first[-1]
                    self.last[-1] = int(numbers[-1])
                    self.distinct[-1] += int((new_turn & known)[start:stop].sum())

    def findings(self, schema: pa.Schema) -> pa.RecordBatch:
        codes = [np.concatenate(c) for c in self.codes]
        cost, edits = cheapest_edits(np.concatenate([x for c in codes for x in (c, [END])]).astype(np.uint8))
        role = [c % 4 for c in codes]
        legal = np.zeros((4, 4), bool)
        legal[[SYSTEM, USER, ASSISTANT], [USER, ASSISTANT, USER]] = True
        count = {name: [int((c // 4 == fault).sum()) for c in codes]
                 for name, fault in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))}
        return rows(count | {
            "id": pa.array([i.as_py() for i in self.ids], schema.field("id").type),
            "gaps": [0 if a is None else b - a + 1 - d for a, b, d in zip(self.first, self.last, self.distinct)],
            "illegal": [int((~legal[r[:-1], r[1:]]).sum()) for r in role], "cost": cost, "audit": [e.decode() for e in edits]}, schema)


def plan_repairs(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """One row per conversation of ``turns`` (``id, turn, role, text``): its faults, and the edits that repair it.

    Turns are taken by number, those without one first and equal ones in a fixed order. ``blank``,
    ``duplicate`` (same role and text as before) and ``truncated`` (no full stop or the like at the end)
    count each turn's first fault, ``illegal`` the neighbours whose roles may not follow each other and
    ``gaps`` the missing numbers. ``audit`` lists the edits: K keeps a turn, R gives it the role that fits,
    D deletes it and I inserts an empty turn. A null role or text counts as empty, and turns without a
    conversation form one. No texts are gathered: a task holds one byte for each turn of a conversation,
    as many as its ``audit`` has. An empty table gives no rows; other columns are ignored.
    """
    codes = _codes(_marked(turns, id_column))
    ordered = codes.repartition("id").sortWithinPartitions("id", F.asc_nulls_first("turn"), "hash").select("id", "turn", "code", "n", "new")
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def plan(batches):
        gathered, last_id, last_turn, schema = _Gathered(), [], [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            schema = pa.schema([batch.schema.field("id"), *((n, pa.int64()) for n in names), ("audit", pa.string())])
            new = _changes(batch.column("id"), last_id)
            new_turn = new | _changes(batch.column("turn"), last_turn)
            if new[0] and gathered.ids:
                yield gathered.findings(schema)
                gathered = _Gathered()
            cut = int(np.flatnonzero(new)[-1]) if new.any() else 0
            if cut:
                gathered.add(batch.slice(0, cut), new[:cut], new_turn[:cut])
                yield gathered.findings(schema)
                gathered = _Gathered()
            gathered.add(batch.slice(cut), new[cut:], new_turn[cut:])
            last_id, last_turn = [batch.column("id")[-1].as_py()], [batch.column("turn")[-1].as_py()]
        if gathered.ids:
            yield gathered.findings(schema)

    columns = ", ".join([f"id {codes.schema['id'].dataType.simpleString()}", *(f"{n} bigint" for n in names), "audit string"])
    return ordered.mapInArrow(plan, columns).withColumnRenamed("id", id_column)


def repaired_turns(turns: DataFrame, plans: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """The turns after the edits of ``plan_repairs``: ``id, position, role, text``.

    The turns of a conversation stand together and in order within one partition. They are read one
    after the other, so a conversation may be longer than memory. One without turns left has no rows.
    """
    marked = _marked(turns, id_column)
    kind = marked.schema["id"].dataType.simpleString()
    parts = (plans.select(F.col(id_column).alias("id"), F.col("audit").alias("text"), F.lit(0).alias("part"))
             .unionByName(marked.withColumn("part", F.lit(1)), allowMissingColumns=True)
             .repartition("id").sortWithinPartitions("id", "part", F.asc_nulls_first("turn"), "hash").select("id", "part", "role", "text"))

    def repair(batches):
        audit, at, end, state, position = "", 0, 0, START, 0
        for batch in batches:
            schema = pa.schema([batch.schema.field("id"), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])
            source, positions, roles, texts = [], [], [], []

            def put(i, role, text):
                nonlocal position
                source.append(i)
                positions.append(position)
                roles.append(role)
                texts.append(text)
                position += 1

            def insert(i):
                nonlocal at, state
                while audit[at:at + 1] == INSERT:
                    state = NEXT[state]
                    put(i, ROLES[state], "")
                    at += 1

            for i, (part, role, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("part", "role", "text")))):
                if part == 0:
                    audit, at, end, state, position = text, 0, len(text.rstrip(INSERT)), START, 0
                    continue
                insert(i)
                edit, at = audit[at], at + 1
                if edit == KEEP:
                    state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
                    put(i, role, text)
                elif edit == REROLE:
                    state = NEXT[state]
                    put(i, ROLES[state], text)
                if at == end:
                    insert(i)
            yield rows({"id": batch.column("id").take(pa.array(source, pa.int64())), "position": positions, "role": roles, "text": texts}, schema)

    return parts.mapInArrow(repair, f"id {kind}, position bigint, role string, text string").withColumnRenamed("id", id_column)


def conversation_digests(repaired: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, from ``repaired_turns`` as it returns them."""
    source = repaired.select(F.col(id_column).alias("id"), "position", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))

    def digest(batches):
        current, value, schema = None, None, None
        for batch in batches:
            schema = pa.schema([batch.schema.field("id"), ("sha256", pa.string())])
            ids, found = [], []
            for i, position, line in zip(*(batch.column(c).to_pylist() for c in ("id", "position", "line"))):
                if position == 0:
                    if current is not None:
                        ids.append(value)
                        found.append(current.hexdigest())
                    current, value = hashlib.sha256(line), i
                else:
                    current.update(b"\n" + line)
            yield rows({"id": ids, "sha256": found}, schema)
        if current is not None:
            yield rows({"id": [value], "sha256": [current.hexdigest()]}, schema)

    return source.mapInArrow(digest, f"id {source.schema['id'].dataType.simpleString()}, sha256 string").withColumnRenamed("id", id_column)
