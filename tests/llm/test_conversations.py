"""Conversation repair against a search through all edits, on made-up turns."""

import re
from itertools import product

import pytest

from kestrel.llm.conversations import GONE, RepairAutomaton, repair_conversations

GRAMMAR = re.compile(r"(s?(ua)+)?")


def cheapest(signature):
    """The best (cost, edits) of all ways to edit a short signature."""
    between = [p for n in range(3) for p in product("ua", repeat=n)]
    best = (float("inf"), "")
    for kept in product(*(["D"] if letter == GONE else ["D", "K", "u", "a"] for letter in signature)):
        for inserted in product(between, repeat=len(signature) + 1):
            cost, edits, roles = 3 * len(inserted[0]), "I" * len(inserted[0]), "".join(inserted[0])
            for letter, edit, new in zip(signature, kept, inserted[1:], strict=True):
                cost += {"D": 4, "K": 0}.get(edit, 3) + 3 * (edit != "D" and letter.isupper()) + 3 * len(new)
                edits += (edit if edit in "DK" else "R") + "I" * len(new)
                roles += {"D": "", "K": letter.lower()}.get(edit, edit) + "".join(new)
            if GRAMMAR.fullmatch(roles):
                best = min(best, (cost, edits))
    return best


def test_every_short_signature_gets_its_cheapest_edits():
    automaton = RepairAutomaton()
    for n in range(3):
        for letters in product("suaoSUAO" + GONE, repeat=n):
            cost, edits, turns = automaton.repair("".join(letters))
            assert (cost, edits) == cheapest("".join(letters)), letters
            assert len(turns) == len(edits) - edits.count("D")


def test_equal_endings_are_one_node():
    automaton = RepairAutomaton()
    automaton.repair("suaua")
    made = len(automaton.after)
    automaton.repair("oaua")
    assert len(automaton.after) == made + 2 - 1  # only the first letter is new


def talk(spark, rows):
    """Turns with clashing extra columns."""
    rows = [(*row, "x", 7, False) for row in rows]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string, at int, blank boolean")


def test_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
        (2, 5, "user", "Who?"), (2, 5, "user", "Who?"), (2, 8, "assistant", "no end"),
        (3, None, None, None),
        (4, 1, "assistant", "I start."), (4, 0, "", "x" * 200_000 + ". \n"), (4, None, "user", "\t"),
    ]
    got = {r.conv_id: r for r in repair_conversations(talk(spark, rows)).collect()}
    facts = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in got.items()}
    assert facts == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 0, 1, 1, 1, 7, "KDK"),
        3: (0, 1, 0, 0, 0, 4, "D"),
        4: (0, 1, 0, 0, 2, 7, "DRK"),
    }
    said = {k: [(x.role, x.text) for x in r.repaired] for k, r in got.items()}
    assert said[2] == [("user", "Who?"), ("assistant", "no end")] and said[3] == []
    assert said[4] == [("user", "x" * 200_000 + ". \n"), ("assistant", "I start.")]


def test_a_missing_answer_is_put_in(spark):
    rows = [(1, 0, "user", "One."), (1, 1, "user", "Two."), (1, 2, "assistant", "Three.")]
    got = repair_conversations(talk(spark, rows)).first()
    assert (got.cost, got.audit) == (3, "KIKK")
    assert [(x.role, x.text) for x in got.repaired] == [("user", "One."), ("assistant", ""), ("user", "Two."), ("assistant", "Three.")]


@pytest.mark.parametrize("rows", [[]])
def test_no_conversations(spark, rows):
    assert repair_conversations(talk(spark, rows)).collect() == []
