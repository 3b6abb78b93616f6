"""Filter interaction reports against filters applied one after the other; all texts are made up for the tests."""

from __future__ import annotations

import re
from itertools import permutations

import numpy as np

from chirpflow.llm import filter_audit

PLAIN = " ".join(f"word{i}" for i in range(60))
TEXTS = [None, "", PLAIN, PLAIN, PLAIN + " #", "word " * 80, "LOUD " * 70, PLAIN.upper(), "a b", "a b", PLAIN + " $ x", "\t" + PLAIN, PLAIN]


def fails(docs, i):
    _, text, _ = docs[i]
    text = text or ""
    words = [w for w in re.split("[ \t-\r]+", text) if w]
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": any((t or "") == text and d < docs[i][0] for d, t, _ in docs)}


def test_audit_equals_filtering_in_every_order(spark):
    docs = [(i, t, "web" if i % 3 else None) for i, t in enumerate(TEXTS)] + [(2, TEXTS[2], "web"), (20, "x", "")]
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 13, 2)}
    failed = [fails(docs, i) for i in range(len(docs))]
    wanted = {}
    for part in ("web", ""):
        members = [i for i, d in enumerate(docs) if (d[2] or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                gone = [i for i in left if failed[i][f]]
                left = [i for i in left if not failed[i][f]]
                shapley[f] += len(gone)
                marks = [labels.get(docs[i][0], (0, 0)) for i in gone]
                wanted[part, "".join(order), step] = [
                    len(left), len(gone), sum(failed[i][f] for i in members) - len(gone),
                    sum(failed[i][f] and sum(failed[i].values()) == 1 for i in members), sum(m[0] for m in marks), sum(m[1] for m in marks)]
        for (p, order, step), row in wanted.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, source string, part string").repartition(3)
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] + [(0, None, None)], "doc_id long, quality int, toxic int")
    got = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.audit_filters(table, marks).collect()}
    assert got == wanted
    assert filter_audit.audit_filters(table.where("false"), marks).collect() == []


def test_walk_knows_the_survivors_of_every_subset():
    cells = np.random.default_rng(1).integers(0, 9, (16, 2))
    states = filter_audit.survivors_by_subset(cells)
    for subset in range(16):
        assert (states[subset] == sum(cells[m] for m in range(16) if not m & subset)).all()
