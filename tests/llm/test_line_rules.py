import random
import re
from collections import Counter

from recordmill.llm.line_rules import clean, judge


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def test_counts_equal_those_of_a_plain_version(spark, odd_docs):
    draw = random.Random(4)
    texts = [" ".join(draw.choices("a b c dd é".split(), k=n)) for n in (5, 6, 9, 30, 200)]
    texts += ["a b c d e a b c d e", "x\ny\nx\n \n \nx \r\n#$|", "a a a a a a", "a a a a a", "𝔘 " * 12]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    for table in (docs, odd_docs):
        texts = {r["doc_id"]: r["text"] for r in table.collect()}
        found = {r["row"]["doc_id"]: tuple(r[n] for n in NAMES) for r in judge(table, ["doc_id"]).collect()}
        assert found == {i: plain_counts(t) for i, t in texts.items()}


def test_documents_made_of_shared_lines_go(spark):
    furniture = "Click here to accept all of the terms\nSee our other pages for more\n"
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(30))
    rows = [(i, furniture + own(i), "h") for i in range(40)]
    rows += [(100, furniture.upper() + "one two", "h"), (101, furniture + "three four", "other")]
    rows += [(200 + i, own(999) + "\n" + own(998), "h") for i in range(60)]
    found = {r["row"]["doc_id"]: r for r in judge(spark.createDataFrame(rows, "doc_id long, text string, source string"), ["doc_id"]).collect()}
    assert [i for i, r in found.items() if not r["kept"]] == [100]
    assert found[0]["n_shared_words"] == 14 and found[101]["n_shared_words"] == 0


def test_the_size_of_a_host_changes_no_verdict(spark):
    made_of_shared = [(i, "one line that very many documents have in common here\n" + f"own{i}", "h") for i in range(30)]
    for size in (50, 3000):
        rows = made_of_shared + [(100 + i, " ".join(f"w{i}x{k}" for k in range(12)), "h") for i in range(size)]
        found = judge(spark.createDataFrame(rows, "doc_id long, text string, source string"), ["doc_id"])
        assert {r["row"]["doc_id"] for r in found.where("NOT kept").collect()} == set(range(30))


def test_shared_lines_leave_the_text(spark):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(20))
    rows = [(i, f"Home | News\n{own(i)}\n\n  HOME |  news\r\nThe end {i}", "h") for i in range(25)] + [(99, "Home | News\n" + own(99), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: r["text"] for r in clean(docs).collect()}
    assert found == {i: f"{own(i)}\n\nThe end {i}" for i in range(25)} | {99: rows[-1][1]}


def test_an_empty_table(odd_docs):
    assert judge(odd_docs.limit(0), ["doc_id"]).collect() == []
