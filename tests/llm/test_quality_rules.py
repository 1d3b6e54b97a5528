"""Quality rules against brute force, the classifier on held-out rows; texts are made up for the test."""

import random
import re

from stockroom.llm import quality_rules


def _counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    copies = sum(line in lines[:n] for n, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated)


def test_counts_match_brute_force():
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a b c d e f g h", "a b c d e f g h " * 2, "a " * 9, "é😀\xa0x\x1c y\n" * 30, "#*$%&|<>" * 4]
    texts += [" ".join(rng.choice("ab") + rng.choice(["", "", "\n"]) for _ in range(rng.randrange(60))) for _ in range(300)]
    for text in texts:
        assert quality_rules.measure(text)[0] == _counts(text)


def test_verdicts_on_held_out_rows(spark):
    rng = random.Random(6)

    def text(good):
        words = ["river", "stone", "walks", "over", "green", "hill"] if good else ["buy", "now", "win!!", "click", "river", "free"]
        return " ".join(rng.choice(words) for _ in range(60))

    rows = [(n, text(n % 3), "de") for n in range(500)]
    rows += [(900, None, None), (901, "", None), (902, "one two three", None), (903, "a b c d e f g h i j " * 5, None)]
    rows += [(904, "long " + " ".join(f"w{n}" for n in range(200_000)), None), rows[1]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label string")
    labels = spark.createDataFrame([(n, int(n % 3 > 0)) for n in range(400)], "doc_id bigint, quality int")
    got = quality_rules.judge(docs, quality_rules.fit_classifier(docs, labels)).collect()
    kept = {r.doc_id: r.kept for r in got}
    assert len(got) == len(rows)
    assert sum(kept[n] == (n % 3 > 0) for n in range(400, 500)) >= 97
    assert not any(kept[n] for n in (900, 901, 902, 903))
    assert all(0 <= r.probability <= 1 for r in got)


def test_without_labels_the_rules_decide(spark):
    docs = spark.createDataFrame([(1, " ".join(map(str, range(30)))), (2, "short")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    classifier = quality_rules.fit_classifier(docs, none)
    assert [(r.kept, r.probability) for r in quality_rules.judge(docs, classifier).orderBy("doc_id").collect()] == [
        (True, None),
        (False, None),
    ]
    assert quality_rules.judge(docs.limit(0), classifier).count() == 0
