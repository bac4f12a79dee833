"""Copied passages are removed from later documents only, and nothing else is."""

from __future__ import annotations

import random

from quarry.llm.line_dedup import patience_blocks, remove_copied_passages


def test_blocks_are_common_and_ordered():
    draw = random.Random(2)
    for _ in range(300):
        a, b = ([draw.randrange(9) for _ in range(draw.randrange(12))] for _ in range(2))
        at = (0, 0)
        for i, j, n in patience_blocks(a, b):
            assert a[i : i + n] == b[j : j + n] and i >= at[0] and j >= at[1] and n
            at = (i + n, j + n)
    assert patience_blocks([1, 2, 3, 4, 5, 6], [9, 3, 4, 8, 6]) == [(2, 1, 2), (5, 4, 1)]


def test_passage_that_its_first_holder_repeats(spark):
    def line(name, n):
        return " ".join(f"{name}{k}" for k in range(n))

    passage = [line(p, 20) for p in "abc"]
    twice = [line("start", 3), *passage, line("between", 4), *passage, line("end", 5)]
    rows = [(1, twice)] + [(i, [line(f"own{i}", 4), *passage, line(f"rest{i}", 6)]) for i in range(2, 6)] + [(6, [line("x", 2), *twice[1:-1], line("y", 2)])]
    found = {r.doc_id: r.text.split("\n") for r in remove_copied_passages(
        spark.createDataFrame([(i, "\n".join(t)) for i, t in rows], "doc_id long, text string")).collect()}
    assert found == {1: twice, 6: [rows[5][1][0], rows[5][1][-1]]} | {i: [t[0], t[-1]] for i, t in rows[1:5]}


def test_removes_copies_only(spark):
    draw = random.Random(3)

    def line(n):
        return " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))

    passage, other, short = [line(20) for _ in range(3)], [line(60)], line(30)
    menu = "Home About"
    rows = [(1, [menu, *passage, line(9)]), (2, [line(12), short, *other]), (3, [line(5), short, menu])]
    rows += [(i, [line(8), menu, "", line(2), *passage, menu, line(9)]) for i in range(4, 40)]
    rows += [(50, [*other, line(3), *passage]), (51, [*passage, *other, line(4)]), (None, other)]
    frame = spark.createDataFrame([(i, "\n".join(t), 7) for i, t in rows] + [(60, None, 7), (61, "", 7), (62, "\n\n", 7), (62, "\n\n", 7)], "doc_id long, text string, lines int")
    found = {(r.doc_id, r.lines): r.text for r in remove_copied_passages(frame.repartition(4)).collect()}
    copied = {*passage, *other}
    for i, lines in rows:
        rest = lines if i in (1, 2) else [x for x in lines if x not in copied]
        assert found[i, 7] == "\n".join(rest), i
    assert (found[60, 7], found[61, 7], found[62, 7]) == (None, "", "\n\n")
    assert remove_copied_passages(frame.limit(0)).collect() == []
