"""Conversation repair against a search through all possible edits. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

from cohortlens.llm.conversations import Repair, _repaired, faults, repair_conversations, repair_report


def plain_faults(rows):
    out, seen = [], []
    for role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        out.append("blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated")
        seen.append((role, text))
    return out


def cheapest(rows):
    """Least (cost, letters) over all edits of the turns with up to two inserted turns at each place."""
    marks = plain_faults(rows)
    found = []
    for kinds in itertools.product("KRD", repeat=len(rows)):
        if any(kind != "D" and mark in ("blank", "duplicate") for kind, mark in zip(kinds, marks)):
            continue
        for added in itertools.product(range(3), repeat=len(rows) + 1):
            if sum(added) > 3:
                continue
            letters = "".join("I" * n + kind for n, kind in zip(added, [*kinds, ""]))
            cost = sum({"K": 0, "R": 1, "D": 2, "I": 5}[letter] for letter in letters)
            cost += sum(5 for kind, mark in zip(kinds, marks) if kind != "D" and mark == "truncated")
            # What each letter may give: a new role fits any place but the first of a system turn.
            initials = iter([role[:1] or "-" for role, _ in rows])
            options = []
            for letter in letters:
                initial = next(initials) if letter != "I" else ""
                if letter != "D":
                    options.append(initial if letter == "K" else "[ua]")
            length = len(options)
            wanted = ("s" if length % 2 else "") + "ua" * (length // 2)
            if length == 1 or not all(re.fullmatch(option, want) for option, want in zip(options, wanted)):
                continue
            found.append((cost, letters))
    return min(found)


def random_rows(draw, length):
    texts = ["Yes.", "No!", "", " \n", "and then", "Why?", "Go on. "]
    return [(draw.choice(["user", "assistant", "system", "user", "", "tool"]), draw.choice(texts)) for _ in range(length)]


def test_equals_search_through_all_edits():
    draw = random.Random(3)
    for length in (0, 1, 2, 3, 4, 5):
        for _ in range(60 if length < 5 else 15):
            rows = random_rows(draw, length)
            repair = Repair()
            letters = "".join(edit.kind for edit in _repaired(repair, faults([(0, *row) for row in rows])))
            assert (repair.cost, letters) == cheapest(rows), rows


def test_settled_edits_leave_early():
    """A long orderly conversation keeps only its last turns open."""
    repair = Repair()
    open_turns = settled = 0
    for i in range(5000):
        settled += sum(1 for _ in repair.add(i, None, "assistant" if i % 2 else "user", f"Turn {i}."))
        open_turns = max(open_turns, i + 1 - settled)
    assert open_turns <= 4


def test_report_and_edits_agree(spark):
    draw = random.Random(8)
    rows = [(conv, draw.choice([None, *range(12)]), *draw.choice(random_rows(draw, 3)), 1) for conv in range(60) for _ in range(draw.randrange(1, 9))]
    rows += [(None, 0, None, None, 1), (99, None, "user", "x" * 100_000 + ".", 1), (99, 2**40, "assistant", "Fine.", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position int")
    edits = defaultdict(list)
    for edit in sorted(repair_conversations(turns).collect(), key=lambda e: e.position):
        edits[edit.conv_id].append(edit)
    given = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        given[conv].append((turn is not None, turn or 0, role or "", text or ""))
    report = {row.conv_id: row for row in repair_report(turns).collect()}
    assert report.keys() == edits.keys() == given.keys()
    for conv, row in report.items():
        ordered = sorted(given[conv])
        marks = plain_faults([(role, text) for *_, role, text in ordered])
        assert (row.blank, row.duplicate, row.truncated) == tuple(marks.count(x) for x in ("blank", "duplicate", "truncated"))
        initials = [role[:1] for *_, role, _ in ordered]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = {turn for known, turn, *_ in ordered if known}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert row.audit == "".join(edit.edit for edit in edits[conv])
        kept = [edit for edit in edits[conv] if edit.edit != "D"]
        assert re.fullmatch("(s?(ua)+)?", "".join(edit.role[0] for edit in kept))
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{e.role}:{e.text}" for e in kept).encode()).hexdigest()


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(turns).count() == repair_conversations(turns).count() == 0
