"""Cross-entropy differences against plain Python, and as a way to tell domains apart."""

from __future__ import annotations

import math
import random
from collections import Counter

from quarry.llm.domain_scores import SMOOTHING, WORD_BITS, fit_domain_models, score_domain


def test_scores_equal_plain_counts(spark):
    draw = random.Random(1)
    near, far = ([f"{p}{i}" for i in range(60)] for p in "ab")
    rows = []
    for i in range(200):
        words = near if i % 2 else far
        rows.append((i, " ".join(draw.choice(words if draw.random() < 0.8 else near + far) for _ in range(draw.randrange(1, 60))), i % 4 == 1, 0))
    rows += [(300, None, True, 0), (301, "", None, 0), (302, "one", None, 0), (302, "One", None, 0), (None, "a1 a2", None, 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, target boolean, n_words int").repartition(5)
    found = score_domain(documents, fit_domain_models(documents)).collect()
    models = []
    for chosen in ([r[1] for r in rows if r[1]], [r[1] for r in rows if r[1] and r[2]]):
        texts = [t.lower().split() for t in chosen]
        models.append((Counter(w for t in texts for w in ["", *t]), Counter(p for t in texts for p in zip(["", *t], t)), sum(map(len, texts))))

    def bits(text, model):
        words = text.lower().split()
        one, two, n = model
        return sum(-math.log2((two[v, w] + SMOOTHING * (one[w] + 1) / (n + (1 << WORD_BITS))) / (one[v] + SMOOTHING)) for v, w in zip(["", *words], words)) / len(words)

    texts, off = {r[0]: r[1] for r in rows}, []
    for row in found:
        if not texts[row.doc_id]:
            assert row.score is None
        else:
            general, target = (bits(texts[row.doc_id], m) for m in models)
            off.append(max(abs(row.background_bits - general), abs(row.score - target + general)))
    assert sum(x > 0.01 for x in off) < 0.1 * len(off) and max(off) < 1  # a few pairs share an entry
    scores = {r.doc_id: r.score for r in found if r.doc_id is not None and r.doc_id < 200 and r.n_words > 20}
    assert max(s for i, s in scores.items() if i % 2) < min(s for i, s in scores.items() if i % 2 == 0)
    assert score_domain(documents.limit(0), fit_domain_models(documents.limit(0))).collect() == []
