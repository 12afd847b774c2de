"""Recurring lines, with text that the test makes up."""

from __future__ import annotations

import random
import re

import pytest

from billrun.llm.line_templates import drop_recurring_lines

SCHEMA = "doc_id long, text string, line string, drop string, words string"


def clean(spark, texts):
    rows = [(i, t, "l", "d", "w") for i, t in texts]
    return sorted((tuple(r) for r in drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)


def test_templates_go_and_text_stays(spark):
    note = "This page was printed on {} by {} for the members of our club"
    texts = [(i, f"{name} has {'abcdefgh'[i]} page {name} alone wrote\n{note.format(f'{i}.3.2020', name)}\n\nThe end") for i, name in enumerate(["Ann", "Bo", "Cy", "Di"])]
    texts += [(10, "twice here only\ntwice here only\ntwice here only"), (11, None), (12, ""), (13, "a b c d e f g\n" * 30_000), (None, note.format("1.1.1999", "Ed"))]
    texts += [(14, "shared by two"), (15, "shared by two"), (15, "shared by two"), (16, "shared  by\ttwo x")]
    expected = [(i, t.split("\n")[0] + "\n", 2) if i is not None and i < 4 else (i, t, 0) for i, t in texts]
    assert clean(spark, texts) == sorted(expected, key=str)


def test_several_templates_among_lines_that_begin_alike(spark):
    names = ["Ann", "Bo", "Cy", "Di", "Ed"]
    texts = [(i, f"Posted in the news section by {name} at noon") for i, name in enumerate(names)]
    texts += [(10 + i, f"Posted in the news section while {name} was out") for i, name in enumerate(names)]
    texts += [(20 + i, "Posted in the news section are two equal copies") for i in range(2)]
    texts += [(30 + i, "Posted in the hall hangs a very old map") for i in range(2)]
    assert clean(spark, texts) == sorted(((i, "", 1) if i < 20 else (i, t, 0) for i, t in texts), key=str)


def test_short_lines_recur_like_others(spark):
    own = ["first text of its own", "another one here", "yet more words"]
    texts = [(i, f"Les.\n{text}\n \nRead more\n{'abc'[i]}") for i, text in enumerate(own)] + [(3, "Read less"), (4, "Read less")]
    assert clean(spark, texts) == [(i, f"{text}\n \n{'abc'[i]}", 2) for i, text in enumerate(own)] + [(3, "Read less", 0), (4, "Read less", 0)]


def test_lines_of_numbers_and_codes_only_recur_exactly(spark):
    own = ["1984\n12 7 33\n1 2 3 4 5\nBerlin 1 2 3 4 5", "H2O\n5 9 8\n1 2 3 4 6\nParis 1 2 3 4 5", "3.14\n1 1 2\n1 2 3 4 7\nRome 5 5 5 5 5"]
    assert clean(spark, enumerate(own)) == [(i, t, 0) for i, t in enumerate(own)]
    assert clean(spark, [(i, f"7 8 9\n{t}\nPage {i} of 9") for i, t in enumerate(own)]) == [(i, t, 2) for i, t in enumerate(own)]


def brute_force(texts: list[tuple], recurring: int = 3) -> list[tuple]:
    """Every line against every other line, each a template of its own."""
    def masked(line):
        words = [" " if re.search("[0-9]", w) else w for w in line.split()]
        return tuple(words if any(w != " " for w in words) else line.split())

    lines = {(i, line): masked(line) for i, text in texts for line in text.split("\n") if line.split()}
    kinds, drop = set(lines.values()), set()
    for template in kinds:
        def fits(words):
            common = [a for a, b in zip(words, template) if a == b]
            alike = words[:3] == template[:3] and len(common) >= 0.8 * len(words) and any(not re.search("^ $|[0-9]", w) for w in common)
            return words == template or len(words) == len(template) and alike

        members = {kind for kind in kinds if fits(kind)}
        if len({i for (i, _), kind in lines.items() if kind in members}) >= recurring:
            drop |= members
    return sorted(((i, "\n".join(line for line in text.split("\n") if lines.get((i, line)) not in drop)) for i, text in texts), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_random_lines_against_brute_force(spark, seed):
    rng = random.Random(seed)
    words = ["the", "a", "old", "new", "red", "x1", "22", "3rd"]

    def line():
        start = rng.choice([["the", "old", "red"], ["a", "7", "new"], ["9", "9", "9"]])
        return " ".join(start + [rng.choice(words) for _ in range(rng.choice([0, 2, 3, 7]))])

    texts = [(i, "\n".join(line() for _ in range(6))) for i in range(60)]
    left = [r[:2] for r in clean(spark, texts)]
    # Lines that belong to a template do not count for others, so more stays than if each line were tried against all.
    for (_, before), (_, after), (_, least) in zip(sorted(texts, key=str), left, brute_force(texts)):
        assert set(least.split("\n")) <= set(after.split("\n")) | {""} and set(after.split("\n")) <= set(before.split("\n")) | {""}
    # Among the lines that stay, no template recurs.
    assert brute_force(left) == left and 60 < sum(text.count("\n") for _, text in left) < 290


def test_line_in_every_document(spark):
    texts = [(i, f"one line for all\nown {'x' * i} line of it y{'z' * i}") for i in range(200)]
    assert all(r[1].startswith("own ") and r[2] == 1 for r in clean(spark, texts))


def test_no_documents(spark):
    assert clean(spark, []) == []
