"""Repair the structure of conversations with the fewest changes.

A conversation may start with a system turn and then alternates between user and
assistant, ending with the assistant. Turns are kept, given the other role, deleted,
or inserted, each at a cost; the cheapest way is a Viterbi search over four states.

A conversation of any length is cut into chunks that are searched at the same time,
from their ends to their starts. A chunk doesn't know the costs behind it, so it
starts from a guess. Costs that are all higher by a constant lead to the same
choices, and after a few turns the guess rarely matters any more. Passes then
repeat the chunks whose guess differs from what the next chunk found by more than a
constant, until none does. With right costs from each turn to the end, a walk from
the start takes the first letter of each cheapest edit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.storage import saved

CHUNK_ROWS = 1 << 16  # turns that one task searches in a row

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3  # costs; the last is added to a cut-off turn that stays

# What the turns so far end with, and where an inserted or renamed turn leads.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
ENDED = (0, 2 * INSERT, INSERT, 0)  # cost of ending after each state
LEGAL_PAIRS = ("su", "ua", "au")

BLANK, DUPLICATE, CUT_OFF = "blank", "duplicate", "truncated"
INK = r"[^\x20\x09-\x0D]"


def keeping(initial: str, state: int) -> int | None:
    """The state after a kept turn, or None if its role can't follow."""
    if initial == "s":
        return SYSTEM if state == START else None
    if initial == "u":
        return None if state == USER else USER
    return ASSISTANT if initial == "a" and state == USER else None


def relative(costs: Iterable[int]) -> tuple[int, ...]:
    """Costs without the constant that they share."""
    costs = tuple(costs)
    return tuple(c - min(costs) for c in costs)


class Steps(dict):
    """For a turn and the relative costs after it: the costs before it, and each state's edit.

    Turns are two letters: the role's initial and what is wrong with the text. There are
    few different turns and costs, so each step is worked out once.
    """

    def __missing__(self, key: tuple[str, tuple[int, ...]]) -> tuple[tuple[int, ...], tuple[str, ...]]:
        (initial, fault), after = key
        stays = TRUNCATED if fault == "t" else 0
        ways = []
        for state in range(4):
            edits = {"D": DELETE + after[state]}
            if fault != "x":
                edits["R"] = REROLE + stays + after[FOLLOWING[state]]
                if (kept := keeping(initial, state)) is not None:
                    edits["K"] = KEEP + stays + after[kept]
            ways.append(edits)
        costs = [min(edits.values()) for edits in ways]
        for _ in range(2):  # at most two turns are inserted in a row
            costs = [min(c, INSERT + costs[FOLLOWING[s]]) for s, c in enumerate(costs)]
        for state, edits in enumerate(ways):
            edits["I"] = INSERT + costs[FOLLOWING[state]]
        self[key] = found = relative(costs), tuple(
            min(e for e, c in edits.items() if c == costs[s]) for s, edits in enumerate(ways))
        return found


def costs_before(tape: str, after: tuple[int, ...], steps: Steps) -> list[tuple[int, ...]]:
    """Relative costs after each turn of a tape and, last, before its first; from the end to the start."""
    costs = [after]
    for k in range(len(tape) - 2, -2, -2):
        costs.append(steps[tape[k:k + 2], costs[-1]][0])
    return costs


def walk(tape: str, after: tuple[int, ...], state: int, last: bool, steps: Steps) -> tuple[list[tuple[int, str, int]], int]:
    """Edits of a tape from a state on, as row, letter and new state; and the state at its end."""
    costs, edits = costs_before(tape, after, steps), []
    for row in range(len(tape) // 2):
        turn = tape[2 * row:2 * row + 2]
        choose = steps[turn, costs[len(tape) // 2 - 1 - row]][1]
        while (edit := choose[state]) == "I":
            state = FOLLOWING[state]
            edits.append((row, edit, state))
        if edit != "D":
            state = keeping(turn[0], state) if edit == "K" else FOLLOWING[state]
        edits.append((row, edit, state))
    while last and ENDED[state]:
        state = FOLLOWING[state]
        edits.append((len(tape) // 2 - 1, "I", state))
    return edits, state


def in_order(turns: DataFrame) -> DataFrame:
    """Number the turns over all conversations: ``place`` rises by one within each range of rows.

    The ranges are cut by rows, so a very long conversation lies in many of them.
    """
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text_print"]
    rows = (turns.where("conv_id is not null")
            .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("text_print", F.md5("text"))
            # Turns that are equal in all columns are spread too; which of them comes first makes no difference.
            .withColumn("copy", F.monotonically_increasing_id()))
    return (rows.repartitionByRange(*order, "copy").sortWithinPartitions(*order, "copy")
            .withColumn("place", F.monotonically_increasing_id()).drop("copy"))


def with_faults(rows: DataFrame) -> DataFrame:
    """``conv_id, place, initial, fault`` of ordered turns; ``fault`` is the first that applies, or null."""
    same = ["conv_id", "role", "text_print"]
    narrow = rows.select(*same, "place", (~F.col("text").rlike(INK)).alias("blank"),
                         (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("cut_off"))
    repeated = narrow.groupBy(*same).agg(F.min("place").alias("first"), F.count("*").alias("times")).where("times > 1")
    fault = (F.when(F.col("blank"), BLANK).when(F.col("place") > F.col("first"), DUPLICATE)
             .when(F.col("cut_off"), CUT_OFF))
    return narrow.join(repeated, same, "left").select(
        "conv_id", "place", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))


def in_next_chunk(column: str) -> Column:
    """The column's value in the conversation's next chunk."""
    return F.lead(column).over(Window.partitionBy("conv_id").orderBy("chunk"))


def as_tapes(faults: DataFrame, chunk_rows: int) -> DataFrame:
    """``conv_id, chunk, place, tape, last``: two letters for each turn of a chunk, and its first place."""
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    mark = F.when(F.col("fault").isin(BLANK, DUPLICATE), "x").when(F.col("fault") == CUT_OFF, "t").otherwise("k")
    turns = F.array_sort(F.collect_list(F.struct("place", F.concat(role, mark).alias("turn"))))
    return (faults.groupBy("conv_id", F.floor(F.col("place") / F.lit(chunk_rows)).alias("chunk"))
            .agg(F.min("place").alias("place"), F.array_join(F.transform(turns, lambda t: t.turn), "").alias("tape"))
            .withColumn("last", in_next_chunk("chunk").isNull()))


def search_backwards(tapes: DataFrame) -> DataFrame:
    """Add ``after`` and ``before``: the right relative costs behind and in front of each chunk."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = Steps()
        for batch in batches:
            before = [known or list(costs_before(tape, tuple(after), steps)[-1]) for tape, after, known in
                      zip(*(batch.column(c).to_pylist() for c in ("tape", "after", "before")))]
            yield batch.set_column(batch.schema.get_field_index("before"), "before", pa.array(before, pa.list_(pa.int32())))

    rows = tapes.withColumns({
        "after": F.when(F.col("last"), F.lit(list(relative(ENDED)))).otherwise(F.lit([0] * 4)),
        "before": F.lit(None).cast("array<int>")})
    while True:
        rows = saved(rows.mapInArrow(search, rows.schema), "conversation-costs")
        rows = rows.withColumn("found", F.coalesce(in_next_chunk("before"), F.col("after")))
        if rows.where("found != after").isEmpty():
            return rows.drop("found")
        rows = rows.withColumns({"before": F.when(F.col("found") == F.col("after"), F.col("before")),
                                 "after": F.col("found")}).drop("found")


def first_states(searched: DataFrame) -> DataFrame:
    """``conv_id, chunk, state`` of conversations in several chunks: what the turns before each chunk end with."""

    def pass_through(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = Steps()
        for batch in batches:
            ends = [[walk(tape, tuple(after), state, False, steps)[1] for state in range(4)]
                    for tape, after in zip(batch.column("tape").to_pylist(), batch.column("after").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.select(["conv_id", "chunk"]).columns, pa.array(ends, pa.list_(pa.int32()))],
                                             ["conv_id", "chunk", "ends"])

    several = searched.where("not last").select("conv_id").distinct()
    ends = searched.join(several, "conv_id", "left_semi").mapInArrow(
        pass_through, searched.select("conv_id", "chunk", F.col("after").alias("ends")).schema)
    # One short row for each chunk of a conversation is brought together, never its turns.
    parts = ends.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("chunk", "ends"))).alias("parts"))
    states = F.aggregate("parts", F.array(F.lit(START)), lambda seen, part: F.array_append(
        seen, F.element_at(part.ends, F.element_at(seen, -1) + 1)))
    return parts.select("conv_id", F.explode(F.zip_with("parts", F.slice(states, 1, F.size("parts")), lambda part, state: F.struct(
        part.chunk.alias("chunk"), state.alias("state")))).alias("part")).select("conv_id", "part.*")


def find_edits(searched: DataFrame) -> DataFrame:
    """``conv_id, place, step, edit, new_role``: the cheapest edits in order; turns are inserted before others."""
    kinds = "conv_id bigint, place bigint, step int, edit string, new_role string"

    def edit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = Steps()
        for batch in batches:
            for row in batch.to_pylist():
                edits, _ = walk(row["tape"], tuple(row["after"]), row["state"], row["last"], steps)
                rows, letters, states = zip(*edits)
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["conv_id"]] * len(rows), pa.int64()), pa.array([row["place"] + r for r in rows], pa.int64()),
                    pa.array(range(len(rows)), pa.int32()), pa.array(letters),
                    pa.array([ROLES[s] if e in "IR" else None for e, s in zip(letters, states)], pa.string())],
                    ["conv_id", "place", "step", "edit", "new_role"])

    begun = searched.join(first_states(searched), ["conv_id", "chunk"], "left")
    return begun.withColumn("state", F.coalesce("state", F.lit(START))).mapInArrow(edit, kinds)


def repair_conversations(turns: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Repair conversations given as ``conv_id, turn, role, text``; other columns are ignored.

    Turns are taken in the order of ``turn`` (nulls first), then role and text. Blank turns
    and those whose role and text stood earlier in the conversation are deleted. Returns one
    row for each edit, in the order of ``conv_id, place, step``: ``edit`` (K keep, R the other
    role, D delete, I insert), ``cost``, the turn as it was (``turn, old_role, text, fault``; null
    where a turn is inserted) and its new ``role``, null if deleted. Of equally cheap ways, the
    one whose letters come first is taken. A null role or text counts as empty, and a
    role that starts with none of s, u and a never fits. Rows without ``conv_id`` are left out.
    """
    rows = saved(in_order(turns), "conversation-turns")
    faults = saved(with_faults(rows), "conversation-faults")
    edits = find_edits(search_backwards(as_tapes(faults, chunk_rows)))
    was = (rows.select("place", "turn", F.col("role").alias("old_role"), "text")
           .join(faults.select("place", "fault"), "place").withColumn("edited", F.lit(True)))
    joined = edits.withColumn("edited", F.col("edit") != "I").join(was, ["place", "edited"], "left")
    stays = F.when((F.col("fault") == CUT_OFF) & (F.col("edit") != "D"), TRUNCATED).otherwise(0)
    price = F.when(F.col("edit") == "D", DELETE).when(F.col("edit") == "R", REROLE).when(
        F.col("edit") == "I", INSERT).otherwise(KEEP)
    return joined.select(
        "conv_id", "place", "step", "edit", (price + stays).alias("cost"), "turn", "old_role", "text", "fault",
        F.when(F.col("edit") == "K", F.col("old_role")).otherwise(F.col("new_role")).alias("role"))


class Report:
    """What one conversation's edits add up to; rows come in order and are not kept."""

    def __init__(self):
        self.counts = {BLANK: 0, DUPLICATE: 0, CUT_OFF: 0}
        self.illegal = self.cost = self.turns = 0
        self.first = self.latest = self.initial = None
        self.audit: list[str] = []
        self.text = hashlib.sha256()
        self.empty = True

    def add(self, edit: str, cost: int, turn: int | None, old_role: str | None, text: str | None, fault: str | None,
            role: str | None) -> None:
        self.audit.append(edit)
        self.cost += cost
        if edit != "I":
            if self.initial is not None and self.initial + old_role[:1] not in LEGAL_PAIRS:
                self.illegal += 1
            self.initial = old_role[:1]
            if fault:
                self.counts[fault] += 1
            if turn is not None and turn != self.latest:
                self.first = turn if self.first is None else self.first
                self.latest = turn
                self.turns += 1
        if edit != "D":
            self.text.update(f"{'' if self.empty else chr(10)}{role}:{text or ''}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.latest - self.first + 1 - self.turns if self.turns else 0
        return (gaps, *self.counts.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest())


REPORT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
          "audit string, repaired_sha256 string")


def report_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_conversations``: faults, cost, edits and a digest of the result.

    ``gaps`` are turn numbers missing between the lowest and the highest, ``illegal`` neighbours
    whose roles can't follow each other. The digest is SHA-256 of the lines ``role:text``. It can
    only be computed in order, so one task reads all turns of a conversation, but holds none.
    """
    columns = ["edit", "cost", "turn", "old_role", "text", "fault", "role"]

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, report = None, Report()
        for batch in batches:
            done = []
            for conv_id, *values in zip(*(batch.column(c).to_pylist() for c in ["conv_id", *columns])):
                if conv_id != current:
                    if current is not None:
                        done.append((current, *report.row()))
                    current, report = conv_id, Report()
                report.add(*values)
            yield as_batch(done)
        if current is not None:
            yield as_batch([(current, *report.row())])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        names = [c.split()[0] for c in REPORT.split(", ")]
        kinds = [pa.int64()] * 7 + [pa.string()] * 2
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * len(names), kinds)], names)

    return (edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
            .select("conv_id", *columns).mapInArrow(add_up, REPORT))
