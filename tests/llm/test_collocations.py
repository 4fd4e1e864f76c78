"""Collocations against a count over all phrases, and the word index against a plain scan."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from changeflow.llm import collocations


def by_hand(rows, longest, least, top, covered):
    """The same phrases, counted one by one."""
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^ \t]+", piece)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(found[i:i + n]) for i in range(len(found) - n + 1))
    out = []
    for lang, f in counts.items():
        total = sum(c for p, c in f.items() if len(p) == 1)
        picked = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        scored = []
        for p, a in picked.items():
            if any(len(q) > len(p) and 100 * c >= covered * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, c in picked.items()):
                continue
            score, _, l, r = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total, -score))
    return sorted(out)


def made_up_texts():
    draw = random.Random(5)
    vocabulary = ["New", "york", "Ünter", "den", "a", "b", "the", "of", "x\x00y", "\x1c"]
    rows = []
    for i in range(400):
        text = "".join(draw.choice(vocabulary) + draw.choice([" ", " ", "  ", "\t", ", ", ".\n", " "]) for _ in range(draw.randrange(30)))
        rows.append((text + "in new York city", draw.choice(["en", "de", None])))
    return rows + [rows[0]] * 50 + [(None, "en"), ("", None), ("only", "fr"), ("w " * 5000, "de")]


def test_equals_a_count_over_all_phrases(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(t, lang, 1, "clash") for t, lang in rows], "text string, lang string, n int, phrase string")
    for longest, top in ((3, 2000), (4, 7)):
        got = sorted(tuple(r) for r in collocations.collocations(docs.repartition(5), longest, 10, top).collect())
        assert got == by_hand(rows, longest, 10, top, 50)


def test_no_rows_and_no_words(spark):
    schema = "text string, lang string"
    assert collocations.collocations(spark.createDataFrame([], schema)).collect() == []
    assert collocations.collocations(spark.createDataFrame([(None, None), (" ,.", "en")], schema)).collect() == []


def test_index_extends_to_both_sides():
    draw = np.random.default_rng(3)
    text = np.concatenate(([0], draw.integers(0, 5, 300), [0])).astype(np.uint32)
    index = collocations.WordIndex(text, 4)
    for sides in ((True, True, True), (False, False, False), (False, True, False), (True, False, True)):
        found = index.single()
        for left in sides:
            found = index.extended(found, left)
            n = found.words.shape[1]
            want = Counter(tuple(text[i:i + n].tolist()) for i in range(len(text) - n + 1) if text[i:i + n].all())
            assert dict(zip(map(tuple, found.words.tolist()), found.size.tolist())) == want
