"""Strict spans against plain regular expressions, and spans that the trees add. All personal data is made up for the test."""

from __future__ import annotations

import random
import re

from tripmart.llm.personal_data import KINDS, find_personal_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def by_hand(text: str | None) -> list[tuple]:
    found = []
    for rank, kind in enumerate(KINDS):
        for m in re.finditer(PATTERNS[kind], text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else False, "card": 14 <= len(digits) <= 19 and luhn(digits or "1"), "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), rank, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def card(rng: random.Random) -> str:
    while not luhn(n := "4" + "".join(rng.choice("0123456789") for _ in range(15))):
        pass
    return n


def test_spans(spark):
    rng = random.Random(7)
    odd = [None, "", "é😀 a.b@c.de_f@g.hi x@y z@-.-", "1.2.3.4.5.6.7.8 999.1.1.1.1 0255.1.2.3 256.1.1.1", "4111 1111-1111 1111 4111  1111 1111 1111", "+1 (555) 010-9999). +12 +1234567890123456 +1.2.3.4",
           "a@b.c" * 50, "x" * 60_000, "9" * 60_000, "1 " * 30_000, "+1 (" * 500, "0" * 15 + " " + "4111111111111111"]
    for _ in range(300):
        odd.append("".join(rng.choice(["1", "23", ".", " ", "-", "+", "@", "a", "é", "(", ")", "4111111111111111", "10.0.0.1", "\n"]) for _ in range(rng.randint(1, 40))))
    for i in range(300):
        odd.append(rng.choice([f"call +1 ({100 + i}) 555-{1000 + i} now", f"card {card(rng)} is", f"host 10.0.{i % 250}.7 up", f'key = "ab{rng.randrange(10**8)}cd"', f"mail me{i}@mail.example now"]))
    odd.append("call (212) 555-0187 now")
    rows = [(i, t, 0, "k") for i, t in enumerate(odd)] + [(None, odd[2], 0, ""), (2, odd[2], 0, "")]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, row int, kind string")).collect()
    assert len(got) == len(rows)
    for r in got:
        text = odd[2 if r["doc_id"] is None else r["doc_id"]]
        assert [tuple(s) for s in r["base"]] == by_hand(text), text
        assert set(map(tuple, r["base"])) <= set(map(tuple, r["spans"]))


def test_forms_that_no_strict_pattern_has_are_found(spark):
    """All contacts and keys are made up."""
    rng = random.Random(11)
    number = lambda: f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    texts = [f"you can call +1 {number()} today" for _ in range(200)] + [f"please write to p{i}.q@mail{i}.example today" for i in range(200)]
    keys = [f'id = "{rng.randrange(10**9, 10**10)}" and {rng.randrange(10**5)}-{rng.randrange(10**5)}' for _ in range(300)]
    phones, addresses = [f"you can call {number()} today" for _ in range(50)], [f"write to ann{i} [at] mail [dot] example today" for i in range(50)]
    every = texts + keys + phones + addresses
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in find_personal_data(spark.createDataFrame(list(enumerate(every)), "doc_id long, text string")).collect()}
    assert not any(got[i] for i in range(400, 700))
    assert all(got[700 + i] == [("phone", 13, 27)] for i in range(50))
    assert all(got[750 + i] == [("email", 9, len(addresses[i]) - 6)] for i in range(50))


def test_copies_do_not_keep_the_trees_from_learning(spark):
    rng = random.Random(9)
    texts = [f"card {card(rng)} is" for _ in range(200)] + [f'key = "ab{rng.randrange(10**7, 10**8)}cd"' for _ in range(100)]
    wrong = "card 4111111111111112 is"
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 60)] + [(-1, wrong)], "doc_id long, text string")
    got = find_personal_data(docs, training_limit=60).where("doc_id = -1").first()
    assert got["base"] == [] and [tuple(s) for s in got["spans"]] == [("card", 5, 21)]


def test_nothing_to_learn_from(spark):
    for rows in ([], [(1, "no data here")], [(1, "mail a@b.example")]):
        got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert len(got) == len(rows) and all(r["base"] == r["spans"] for r in got)
