"""Copies of benchmark questions, with questions that the test makes up."""

from __future__ import annotations

from billrun.llm.decontamination import find_leaks

SCHEMA = "doc_id long, text string, item_id string, said string, words string, at string"
QUESTION = "If Anna buys 12 apples and 3.5 kg of flour, how much does Anna pay when 12 apples cost as much as the flour?"
PLAIN = "the quick brown fox jumps over the lazy dog while seven wizards box in the rain"


def leaks(spark, texts, items=((1, QUESTION), (2, PLAIN), (3, "too short"), (4, None), (None, PLAIN), (2, PLAIN))):
    docs = spark.createDataFrame([(i, t, "i", "s", "w", "a") for i, t in texts], SCHEMA)
    benchmark = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, doc_id long")
    return {(r.doc_id, r.item_id): r.share for r in find_leaks(docs, benchmark).collect()}


def test_copies_are_found(spark):
    other = QUESTION.replace("12", "40").replace("Anna", "Boris").replace("3.5 kg", "7 pounds")
    texts = [
        (1, f"Some text before. {QUESTION} And after."),
        (2, f"Before {other} and after"),
        (3, other.replace("Boris pay", "Clara pay").replace("40 apples cost", "41 apples cost")),
        (4, " ".join(w + "!!" for w in QUESTION.upper().split())),
        (5, PLAIN + " " + "x y " * 60_000),
        (6, " ".join(PLAIN.split()[:6]) + " and then nothing more of it"),
        (7, None), (8, ""), (9, "too short"), (None, PLAIN), (5, PLAIN),
        (10, "say " + PLAIN.upper().replace(" ", "  \n")),
    ]
    found = leaks(spark, texts)
    assert set(found) == {(1, 1), (2, 1), (4, 1), (5, 2), (10, 2)}
    assert found[5, 2] == 1.0


def test_equal_numbers_may_differ_and_one_break_costs_its_own_windows_only(spark):
    fruit = "A basket holds 2 apples and 2 pears, so how many pieces of fruit does it hold?"
    trip = "When Anna leaves the house at dawn and walks along the river to the old mill, how long until the bells ring for Anna?"
    texts = [(1, fruit.replace("2 apples", "3 apples").replace("2 pears", "5 pears")), (2, trip.replace("for Anna", "for Boris")), (3, fruit.replace("2 pears", "4 pears"))]
    assert set(leaks(spark, texts, items=((1, fruit), (2, trip)))) == {(1, 1), (2, 2), (3, 1)}


def test_short_questions_are_matched_as_a_whole(spark):
    items = [(1, "Who wrote the red book?"), (2, "Add 12 and 30"), (3, "a short one"), (4, PLAIN)]
    texts = [(1, "They asked: who wrote the RED book, and when?"), (2, "Now add 7 and 9."), (3, "who wrote the book"), (4, "a short one"), (5, PLAIN), (6, "wrote the red book who")]
    assert leaks(spark, texts, items) == {(1, 1): 1.0, (2, 2): 1.0, (5, 4): 1.0}


def test_empty_tables(spark):
    assert leaks(spark, []) == {}
    assert leaks(spark, [(1, PLAIN)], items=()) == {}
