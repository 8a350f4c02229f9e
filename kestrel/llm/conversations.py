"""Repair of chat transcripts at the least cost.

A well-formed conversation is empty, or an optional system turn followed by
user and assistant turns in alternation that ends with the assistant. Turns may be
kept, given another role, deleted or inserted; the cheapest edits win.

What the edits cost depends only on the conversation's *signature*: one letter
for each turn, for its role and fault. Signatures are far fewer than conversations
and mostly end alike, so each distinct one is taken once, and all of them share
their endings in an automaton that is built from the end. Every node knows, for
each state of the grammar, the least cost of the rest and the edit to begin with;
both are found when the node is made, from the node after it. The texts
themselves are shuffled once, to meet the edits of their signature.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.text import stored

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: States of the grammar: nothing yet, after the system turn, after a user's, after an assistant's; and where a user's or assistant's turn leads from each.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT_STATE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ENDS = (START, ASSISTANT)
ROLE = {USER: "user", ASSISTANT: "assistant"}
INITIAL = {SYSTEM: "s", USER: "u", ASSISTANT: "a"}
#: Letter of a turn that has to go, whatever its role; a truncated turn has its letter in capitals, and other roles have an o.
GONE = "-"
#: Nodes of the automaton that a task remembers; beyond it, the task begins a new one.
NODES = 1_000_000


class RepairAutomaton:
    """Endings of signatures as nodes, each made once.

    `best[node][state]` is (cost, edit, state after the edit) for the rest of the
    conversation from there. An insertion stays at the node, any other edit goes on
    to `after[node]`. Node 0 is the end.
    """

    def __init__(self):
        self.nodes: dict[tuple[str, int], int] = {}
        self.after = [0]
        self.best = [self.with_insertions([(0, "", s) if s in ENDS else (float("inf"), "", s) for s in range(4)])]

    @staticmethod
    def with_insertions(best: list[tuple]) -> list[tuple]:
        """Also consider turns put in here; two in a row lead to every state that any number leads to."""
        for _ in range(2):
            best = [min(found, (best[NEXT_STATE[s]][0] + INSERT, "I", NEXT_STATE[s])) for s, found in enumerate(best)]
        return best

    def node(self, letter: str, after: int) -> int:
        """The node of the ending that starts with `letter` and goes on at `after`."""
        known = self.nodes.get((letter, after))
        if known is not None:
            return known
        rest, extra, options = self.best[after], TRUNCATED * letter.isupper(), []
        for state in range(4):
            # Equal costs: the first letter decides, since each edit leaves one way to go on.
            found = [(rest[state][0] + DELETE, "D", state)]
            if letter != GONE:
                to = NEXT_STATE[state]
                found.append((rest[to][0] + REROLE + extra, "R", to))
                if letter.lower() == INITIAL[to]:
                    found.append((rest[to][0] + extra, "K", to))
                elif letter.lower() == "s" and state == START:
                    found.append((rest[SYSTEM][0] + extra, "K", SYSTEM))
            options.append(min(found))
        self.after.append(after)
        self.best.append(self.with_insertions(options))
        self.nodes[letter, after] = len(self.after) - 1
        return len(self.after) - 1

    def repair(self, signature: str) -> tuple[int, str, list[dict]]:
        """Cost, edits and the resulting turns: place of the turn taken (none if put in), and its new role if it gets one."""
        node = 0
        for letter in reversed(signature):
            node = self.node(letter, node)
        state, place, edits, turns = START, 0, [], []
        cost = self.best[node][START][0]
        while self.best[node][state][1]:
            _, edit, state = self.best[node][state]
            edits.append(edit)
            if edit != "D":
                turns.append({"place": None if edit == "I" else place, "role": None if edit == "K" else ROLE[state]})
            if edit != "I":
                node, place = self.after[node], place + 1
        return cost, "".join(edits), turns


PLAN = pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string())]))
REPAIRS = pa.schema([("signature", pa.string()), ("cost", pa.int64()), ("audit", pa.string()), ("plan", PLAN)])


def repairs(signatures: DataFrame) -> DataFrame:
    """The cheapest edits of each distinct signature: (signature, cost, audit, plan)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = RepairAutomaton()
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch["signature"][start : start + 1000].to_pylist()
                if len(automaton.after) > NODES:
                    automaton = RepairAutomaton()
                found = zip(*map(automaton.repair, part), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip((part, *found), REPAIRS, strict=True)], schema=REPAIRS)

    # Sorted from the end, signatures that end alike come to one task, one after the other.
    from_end = F.reverse("signature")
    sorted_ = signatures.select("signature").distinct().repartitionByRange(from_end).sortWithinPartitions(from_end)
    return sorted_.mapInArrow(work, "signature string, cost long, audit string, plan array<struct<place: int, role: string>>")


def signatures_of(turns: DataFrame) -> DataFrame:
    """Counts of faults and the signature of each conversation; `turns` has conv_id, turn, role, digest, blank and finished."""
    order = F.asc_nulls_first("turn"), "role", "digest"
    inside, same = Window.partitionBy("conv_id").orderBy(*order), Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    initial = F.substring("role", 1, 1)
    turns = turns.select(
        "*",
        F.row_number().over(inside).alias("at"),
        (F.lag(initial).over(inside).isNotNull() & ~F.concat(F.lag(initial).over(inside), initial).isin("su", "ua", "au")).alias("illegal"),
    )
    turns = turns.withColumn("again", F.row_number().over(same) > 1)
    duplicate, truncated = ~F.col("blank") & F.col("again"), ~F.col("blank") & ~F.col("again") & ~F.col("finished")
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = F.when(F.col("blank") | F.col("again"), GONE).when(truncated, F.upper(letter)).otherwise(letter)
    spelled = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", letter.alias("letter")))), lambda x: x.letter), "")
    count = lambda fault, name: F.count_if(fault).alias(name)
    return turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
        count(F.col("blank"), "blank"), count(duplicate, "duplicate"), count(truncated, "truncated"), count(F.col("illegal"), "illegal"),
        spelled.alias("signature"),
    )


def marked(turns: DataFrame) -> DataFrame:
    """Turns with what their text says of them: a digest, whether it is blank, and whether it ends a sentence."""
    text = F.coalesce("text", F.lit(" "))
    ending = F.right(F.rtrim(text, F.lit(" \t\n\v\f\r")), F.lit(1))
    return turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
        F.unhex(F.md5(text)).alias("digest"), (ending == "").alias("blank"), ending.isin(".", "!", "?").alias("finished"),
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair every conversation of `turns` (conv_id, turn, role, text) by its cheapest edits.

    Turns are taken in order of `turn`, nulls first, then by role and digest of the
    text. A null role or text counts as one space. A turn's first fault counts:
    blank (no visible character), duplicate (role and text stood earlier in the
    conversation) or truncated (the last visible character is none of ``.!?``).
    Keeping a turn is free, another role costs 3, deleting it 4, putting in a turn
    without text 3, and a truncated turn that stays 3 more. Blank and duplicate
    turns are deleted. A role is told by its first letter.

    Returns one row per conv_id: gaps (turn numbers missing between the first and
    the last), blank, duplicate, truncated, illegal (neighbours that may not follow
    each other), cost, audit (K, R, D and I for each edit in order; of equally cheap
    ones the first in the alphabet) and repaired (array of role and text). Other
    columns are ignored; without turns there are no rows.
    """
    turns = marked(turns)
    found = stored(signatures_of(turns.drop("text")), "conversation-signatures")
    found = found.join(repairs(found), "signature").drop("signature")
    texts = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "digest", "text"))).alias("turns"))

    def taken(step: Column) -> Column:
        turn = F.get("turns", step.place)
        return F.struct(F.coalesce(step.role, turn.role).alias("role"), F.coalesce(turn.text, F.lit("")).alias("text"))

    return texts.join(found, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", F.transform("plan", taken).alias("repaired")
    )
