"""What texts say before a word has to count in their language-model score."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm.context_mixing import score_texts
from tillroll.llm.continuations import log_gains, stretches
from tillroll.llm.textbytes import mix


def test_word_order_and_copies_count(spark):
    # Made up: words drawn at random, one passage that many texts share, and one text that occurs twice.
    random = np.random.default_rng(5)
    draw = lambda n: [f"w{k}" for k in random.integers(0, 400, n)]
    passage, twice = draw(120), draw(150)
    made = [(k, " ".join(draw(40) + passage + draw(40))) for k in range(40)]
    mixed = [str(w) for w in random.permutation(passage)]
    made += [(100, " ".join(passage)), (101, " ".join(mixed)), (50, " ".join(twice)),
             (51, " ".join(twice)), (52, " ".join(draw(150))), (102, None), (103, "")]
    docs = spark.createDataFrame(made, "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") < 100).collect()}
    assert got[100]["score"] > 0.6 * got[101]["score"]  # the same words in another order
    assert got[100]["score"] > 0.6 * got[100]["base_score"]
    assert got[50]["bits_per_byte"] < 0.9 * got[52]["bits_per_byte"]
    assert got[50]["score"] == pytest.approx(got[51]["score"])
    assert got[102]["score"] == got[103]["score"] < 0


def test_equal_passages_are_cut_alike():
    random = np.random.default_rng(6)
    passage = mix(random.integers(0, 1 << 60, 400))
    own = mix(random.integers(0, 1 << 60, 77))
    start, end, context, value = stretches(np.concatenate([passage, own, passage]),
                                           np.array([0, 400, 400, 877]))
    first, second = (set(zip(context[k].tolist(), value[k].tolist())) for k in (start < 400, start >= 400))
    assert len(first) > 5 and len(first - second) <= 1  # only the very first cut depends on the place
    assert (start[0], end[-1]) == (2, 877) and (start[1:] >= end[:-1]).all()


def test_gains_equal_a_plain_count(spark, tmp_path):
    random = np.random.default_rng(7)
    made = [(row, row % 4 != 0, [int(c) for c in random.permutation(12)[:random.integers(0, 9)]])
            for row in range(60)]
    made = [(row, learned, own, [int(v) for v in random.integers(0, 1 + row % 3, len(own))],
             [-float(v) for v in random.integers(1, 30, len(own))]) for row, learned, own in made]
    scored = spark.createDataFrame(made, "row long, learned boolean, contexts array<long>, "
                                         "stretches array<int>, costs array<float>").repartition(4)
    seen = defaultdict(Counter)
    for _, learned, contexts, values, _ in made:
        for c, v in zip(contexts, values):
            seen[c][v] += learned
    steps, bits, tally = lambda n: min(math.ceil(math.log2(n + 1)), 7), [], Counter()
    for row, learned, contexts, values, costs in made:
        last = None
        for c, v, cost in zip(contexts, values, costs):
            others = seen[c] - Counter({v: int(learned)})
            ranked = sorted(((n, k) for k, n in others.items()), reverse=True) + [(0, None)] * 2
            if not ranked[0][0]:
                continue
            hit = ranked[0][1] == v
            gate = steps(ranked[0][0]), steps(ranked[1][0]), last
            bits.append((row, gate, hit, cost))
            if learned:
                tally[gate, hit] += 1
            last = hit
    want = Counter()
    for row, gate, hit, cost in bits:
        n = tally[gate, True] + tally[gate, False]
        chance = (tally[gate, True] + 0.4) / (n + 0.8)
        want[row] += math.log(chance + (1 - chance) * math.exp(cost)) - cost if hit else math.log(1 - chance)
    got = {r["row"]: r["gain"] for r in log_gains(scored, str(tmp_path)).collect()}
    assert got.keys() == want.keys() and len(got) > 40
    for row, gain in want.items():
        assert got[row] == pytest.approx(gain, abs=1e-6)
