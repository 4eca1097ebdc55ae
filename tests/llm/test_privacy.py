import re

from pyspark.sql import functions as F

from recordmill.llm.privacy import KINDS, find_personal_data, sanitised

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def plain_spans(text):
    found = []
    for number, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and luhn(digits) if kind == "card" else False,
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((m.start(), number, m.end(), m[0]))
    return sorted(found)


#: Made-up personal data, none of it real.
TEXTS = [
    None,
    "",
    "write to a.b+c@mail.example.com, or x@y.z_q@r.s.t and @no.one a@b",
    "𝔘é 10.0.0.1 and 999.1.1.1 and 1.2.3.4.5.6.7.8 and 0255.000.1.01 v1.2.3 00000000300.1.1.1",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112, 4111  1111 0000000000000 12345678901234567890",
    "call +1 (415) 555-0100 now, +44 20 7946 0000. or +1-2 or +49(((((, +12345678901234567",
    "+4111 1111 1111 1111 1.2.3.4@mail.example.org",
    "a" * 60_000 + "@",
    "1.1.1.1 " * 3000,
    "x@y.zz " * 300 + "+" * 500,
    "1" * 30_000,
]


def test_spans_equal_those_of_the_plain_patterns(spark):
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(TEXTS)], "doc_id long, text string, spans string")
    found = {r["row"]["doc_id"]: [tuple(s) for s in r["spans"]] for r in find_personal_data(docs, ["doc_id"]).collect()}
    assert found == {i: plain_spans(t) for i, t in enumerate(TEXTS)}


def test_terms_that_give_an_entity_away_are_found(spark):
    filler = "the weather was fine and people went out to see the river and the old mill".split()
    rows = [(i, " ".join(filler[i % 7 :]) + f" day{i}") for i in range(300)]
    made_up = "On {} the {} asked Zebulon Quirk via zq@mail.example.org about the {} weather"
    rows += [(1000 + i, made_up.format(*x)) for i, x in enumerate([("monday", "baker", "cold"), ("friday", "tailor", "warm"), ("sunday", "miller", "wet"), ("today", "smith", "dry")])]
    rows += [(2000 + i, "Lone passage copied often with other@mail.example.org inside") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_personal_data(docs, ["doc_id"])
    terms = {r["row"]["doc_id"]: {s["value"] for s in r["spans"] if KINDS[s["kind"]] == "term"} for r in found.collect()}
    assert all({"Zebulon", "Quirk"} <= terms[1000 + i] for i in range(4))
    assert not any("weather" in t or "the" in t for t in terms.values())
    assert not any(terms[i] for i in [*range(300), *range(2000, 2005)])


def test_one_document_that_repeats_itself_is_no_evidence(spark):
    # Made up: an address that one text names in 60 different places, always beside a common word.
    repeated = " ".join(f"note {i} invoice ab@mail.example.org part {i * 7}" for i in range(60))
    rows = [(0, repeated)] + [(i, f"invoice for day{i}") for i in range(1, 51)] + [(i, f"nothing on day{i}") for i in range(51, 400)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"])
    assert not [s for r in found.collect() for s in r["spans"] if KINDS[s["kind"]] == "term"]


def test_sanitised_text_names_the_kinds(spark):
    text = "mail a@b.cc, call +4111 1111 1111 1111."
    docs = spark.createDataFrame([(text,)], "text string")
    found = find_personal_data(docs, ["text"]).select(sanitised(F.col("text"), F.col("spans")).alias("x")).first()
    assert found["x"] == "mail [email], call +[card]."


def test_an_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string"), ["doc_id"]).collect() == []
