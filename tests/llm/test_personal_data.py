"""Personal data against plain regular expressions, and learned patterns on made-up texts."""

import random
import re

from pumpwatch.llm import personal_data as pii


def _luhn(digits):
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text):
    return re.sub("[^0-9]", "", text)


PLAIN = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda t: 14 <= len(_digits(t)) <= 19 and _luhn(_digits(t))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 10 <= len(_digits(t)) <= 15),
]


def _base(text):
    found = []
    for order, (kind, pattern, keep) in enumerate(PLAIN):
        found += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if keep(m[0])]
    return [s for _, _, s in sorted(found)]


def _found(spark, texts, **trust):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, spans int").repartition(3)
    found = pii.personal_data(docs, pii.Trust(**trust))
    return {r[0]: r[1] for r in found.select("doc_id", pii.described("spans")).collect()}


def test_known_forms_equal_plain_expressions(spark):
    # All addresses and numbers are made up for the test.
    pick = random.Random(9)
    pieces = ["a.b@c.de", "@", "x@y", "ü", "1.2.3.4", "256.1.1.1", ".5", "0001.02.3.255", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 123456-78", "+1", " ", " ", "-", "_z@q.org", "7", "٣", "+1+2 555 0100 200 ", "\n"]
    texts = ["".join(pick.choices(pieces, k=pick.randint(1, 25))) for _ in range(600)]
    texts += [None, "", "1" * 5_000, "a" * 5_000, "1.1." * 2_000, "@" * 2_000, "+1" + "(" * 2_000, "a@b.c_x@d.com x@d.com"]
    found = _found(spark, texts)
    assert {i: [s for s in spans if not s.startswith("context")] for i, spans in found.items()} == {i: _base(t) for i, t in enumerate(texts)}


def test_learns_what_leads_to_identifiers(spark):
    # Made-up people: telephone numbers teach the pattern, member numbers of unknown form follow it too.
    texts = [f"Reach me at +1 555 01{i:02d} {i:03d} today" for i in range(20)]
    texts += ["please reach ME at 0555-010-9999, thanks", "é reach me at MB/2231-774-X", "order number 20240101-77 shipped"]
    texts += [f"order number 2024{i:04d}-77 shipped" for i in range(20)]
    found = _found(spark, texts)
    assert found[20] == ["context:19:32"]
    assert found[21] == ["context:14:27"]
    assert all(not found[i] for i in range(22, len(texts)))
    assert _found(spark, texts, least_strings=40)[20] == []


def test_a_found_string_makes_another_pattern_trusted(spark):
    # Made-up numbers: those behind "call" are learned first, and they vouch for "member".
    texts = [f"call +1 555 0100 {i:03d}" for i in range(40)]
    texts += [f"call 77700{i}" for i in range(5)] + [f"member 77700{i}" for i in range(5)] + ["member 123456"]
    assert _found(spark, texts, rounds=1)[50] == []
    assert _found(spark, texts, rounds=2, least=0.7)[50] == ["context:7:13"]


def test_time_grows_with_the_text_alone():
    for piece in (b"a", b"1", b"1.", b"@", b"a@", b"+1", b"+1(", b"a.b-"):
        pii.known_spans(piece * 300_000)
        pii.unknown_spans(piece * 300_000, [])


def test_empty_table_and_repeated_keys(spark):
    docs = spark.createDataFrame([(None, "a@b.cd"), (None, None), (1, "a@b.cd"), (1, "")], "doc_id long, text string")
    assert pii.personal_data(docs.limit(0)).count() == 0
    assert sorted(len(r["spans"]) for r in pii.personal_data(docs).collect()) == [0, 0, 1, 1]
