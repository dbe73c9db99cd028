from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from rows import ODD, documents

from moodline.llm import queries
from moodline.llm.collocations import count_windows, find_collocations, frequent_runs


def brute_force(rows, least, most):
    """The same phrases by counting every run of one to four words."""
    total, count = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            total[lang] += len(words)
            for size in range(1, 5):
                count[lang].update(words[i : i + size] for i in range(len(words) - size + 1))
    out = []
    for lang, of in count.items():
        longer = Counter()
        for phrase, a in of.items():
            inner = {phrase[i:j] for i in range(len(phrase)) for j in range(i + 2, len(phrase) + 1)} - {phrase}
            for part in inner if a >= least else ():
                longer[part] = max(longer[part], a)
        found = []
        for phrase, a in of.items():
            if len(phrase) > 1 and a >= least and 100 * longer[phrase] < 80 * a:
                cuts = [(2_000_000 * a // (of[phrase[:k]] + of[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(phrase).encode(), of[phrase[:k]], of[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def test_same_as_counting_every_phrase(spark, odd, sf001):
    rng = random.Random(4)
    words = ["new", "York", "new\tyork", "city", "the", "The", "the", "a", "b,", "c.", "d;\n", "é", "É", " ", "x!y", "-"]
    made_up = [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(60)))) for i in range(200)]
    for docs, least, most in (
        (documents(spark, made_up + ODD + ODD, extra=True), 5, 40),
        (documents(spark, made_up), 1, 10**6),
        (queries.documents(spark, odd), 3, 2000),
        (queries.documents(spark, sf001), 30, 2000),
        (documents(spark, []), 30, 2000),
    ):
        rows = [(r.lang, r.text) for r in docs.select("lang", "text").collect()]
        found = find_collocations(docs, least, most)
        assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, least, most)


def test_language_and_text_may_be_missing(spark):
    rows = [(None, "red wine"), ("und", "Red wine"), ("en", None), (None, "red wine, red"), ("en", "")]
    found = find_collocations(spark.createDataFrame(rows, "lang string, text string"), least=3).collect()
    assert [tuple(r) for r in found] == [("und", 1, "red wine", 3, 4, 3, 7, 857142)]


def test_windows_end_before_a_rare_run_of_four(spark):
    rows = [("en", "a b  c"), ("en", "b c\td")] * 5 + [("en", "a b c d")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    windows = count_windows(docs, frequent_runs(docs, 5)).groupBy("run").sum("n").collect()
    assert {tuple(r) for r in windows} == {("a b c", 6), ("b c", 5), ("b c d", 6), ("c", 5), ("c d", 6), ("d", 6)}


def test_frequent_runs_do_not_depend_on_when_tasks_send_them(spark, sf001):
    docs = queries.documents(spark, sf001).select("lang", "text")
    at_once = frequent_runs(docs, 30)
    assert at_once.any() and (at_once == frequent_runs(docs, 30, hold=1000)).all()
