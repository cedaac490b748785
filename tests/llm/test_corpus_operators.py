"""Training-data operators against brute force, round trips and held-out labels."""

import hashlib
import itertools
import math
import re
import subprocess
import sys
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import sketch_join
from tillroll.llm.chat_format import (Turn, conversation_digests, format_turn, parse_conversation)
from tillroll.llm.components import connected
from tillroll.llm.context_mixing import learn_mixer, score_texts
from tillroll.llm.mixing import mix_documents, mix_report, route, share_out
from tillroll.llm.neighbours import nearest
from tillroll.llm.packing import pack_documents, pack_lengths
from tillroll.llm.quality_rules import judge, keep_documents
from tillroll.llm.sketch_join import near_duplicates
from tillroll.llm.subwords import score_quality
from tillroll.llm.textbytes import Words, shingle_sets
from tillroll.llm.token_counts import count_tokens
from tillroll.llm.toxicity import Lexicon, evidence, folded, score_toxicity
from tillroll.llm.transducer import Transducer

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda found: found[0].lower(), text or "")


def words(text):
    return WORD.findall(text or "")


def rows(docs):
    return [(r["doc_id"], r["text"]) for r in docs.collect()]


def test_token_counts_equal_the_library(docs, tokenizer_json):
    library = Tokenizer.from_str(tokenizer_json)
    want = sorted((k, len((t or "").encode()),
                   len(library.encode(t or "", add_special_tokens=False).ids)) for k, t in rows(docs))
    got = count_tokens(docs, tokenizer_json, limit=100).collect()
    assert sorted((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in got) == want
    assert all(r["over_limit"] == (r["n_tokens"] > 100) for r in got)


def test_long_pieces_are_composed_from_chunks(tokenizer_json):
    library, transducer = Tokenizer.from_str(tokenizer_json), Transducer(tokenizer_json)
    texts = ["ab" * 3000, "=" * 5000, "thequickbrownfox" * 400, "é" * 999]
    want = [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert transducer.count(pa.array(texts)).tolist() == want


def test_packed_pieces_hold_every_token_once(docs, tokenizer_json):
    library, got = Tokenizer.from_str(tokenizer_json), pack_documents(docs, tokenizer_json, 64).collect()
    want = Counter()
    for k, text in rows(docs):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        head = len(ids) % 64 or 64
        for n, a in enumerate([0, *range(head, len(ids), 64)]):
            part = ids[a:head if not a else a + 64]
            want[k, n, a, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"])
                   for r in got) == want
    for _, own in itertools.groupby(sorted(got, key=lambda r: (r["sequence_id"], r["offset"])),
                                    key=lambda r: r["sequence_id"]):
        at = 0
        for r in own:
            assert r["offset"] == at
            at += r["length"]
        assert at <= 64


def test_exact_complements_fill_sequences():
    assert sum(n for _, n in pack_lengths({60: 5, 40: 5, 50: 2, 30: 1, 20: 2}, 100)) == 7
    patterns = pack_lengths({97: 4, 1: 12, 100: 3}, 100)
    assert all(sum(p) == 100 for p, _ in patterns) and sum(n for _, n in patterns) == 7


def test_mix_keeps_to_targets_and_repeats_agree(docs):
    got = mix_report(docs).collect()
    assert Counter((r["doc_id"], r["size"]) for r in got) == Counter(
        (k, len(words(t))) for k, t in rows(docs))
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in got)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mix_report(docs).collect()))
    assert mix_documents(docs).columns == docs.columns


def test_flow_serves_overlapping_sources():
    taken = route({("a",): 100, ("a", "b"): 100, ("b",): 10}, {"a": 120, "b": 90}, most=3)
    assert taken == {("a",): 100, ("a", "b"): 100, ("b",): 10}  # every word once, none twice
    assert share_out(90, {"a": 1, "b": 1}, {"a": 10, "b": 80}, 3) == {"a": 30.0, "b": 60.0}


def test_text_measures_equal_brute_force(docs):
    def brute(text):
        own, seen, again = words(text), set(), 0
        for line in (text or "").split("\n"):
            if WORD.search(line):
                again += line in seen
                seen.add(line)
        windows = [tuple(own[k:k + 3]) for k in range(len(own) - 2)]
        count = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(3)}
        failed = len(own) < 50 or 100 * len(covered) > 50 * len(own)
        return (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), again,
                len(covered), failed)

    got = judge(docs).collect()
    assert Counter(tuple(r)[:7] for r in got) == Counter((k, *brute(t)) for k, t in rows(docs))
    assert not any(r["kept"] and r["base_failed"] for r in got)
    kept = keep_documents(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r["kept"] for r in got)


def test_rules_follow_the_group(spark):
    # Made up: one source writes tables, the other prose; junk stands out in each.
    plain = [" ".join(f"word{(k * j) % 7919}" for j in range(1, 80)) for k in range(1, 301)]
    tables = [t.replace(" ", " | ") for t in plain]
    junk = plain[0].replace(" ", "### ")
    made = [(k, t, "en", "prose") for k, t in enumerate([*plain, junk, tables[0]])]
    made += [(k + 1000, t, "en", "tables") for k, t in enumerate([*tables, junk.replace("###", "#######")])]
    got = judge(spark.createDataFrame(made, "doc_id long, text string, lang string, source string"))
    assert {r["doc_id"] for r in got.where("not kept").collect()} == {300, 301, 1300}


def test_formatted_turns_read_back(spark):
    # Made-up turns full of the template's own marks.
    parts = ["", "\\", "### ", "</turn>", "\\### user: </turn> ok", "a\\\\", "\n", ": ", "\\</turn>\\\\"]
    turns = [Turn(a, b + c) for a in parts for b in parts for c in parts]
    whole = "".join(map(format_turn, turns))
    assert [read.turn for read in parse_conversation(whole)] == turns
    assert format_turn(Turn("user", "plain C:\\dir")) == "### user: plain C:\\dir</turn>\n"
    data = [(1, 1, "assistant", parts[4]), (1, 0, "user", None), (None, None, None, None),
            (2, 0, "assistant", "x"), (2, 0, "assistant", "x")]
    got = {r["conv_id"]: r for r in conversation_digests(spark.createDataFrame(
        data, "conv_id long, turn long, role string, text string")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1]["turns_sha256"] == digest(f"user\n\nassistant\n{parts[4]}\n")
    assert got[1]["loss_sha256"] == digest(parts[4]) and got[2]["loss_sha256"] == digest("xx")
    assert got[None]["n_turns"] == 1 and got[None]["loss_chars"] == 0


@pytest.mark.parametrize("block", [sketch_join.BLOCK, 6])
def test_near_duplicates_equal_brute_force(spark, docs, monkeypatch, block):
    monkeypatch.setattr(sketch_join, "BLOCK", block)
    # Made up: a crowd of copies with a few words changed, more than are paired directly.
    crowd = [" ".join(w if (k * j) % 41 else f"new{k}" for j, w in enumerate(["x", *[f"c{i}" for i in range(200)]], 1))
             for k in range(40)]
    more = spark.createDataFrame([(100 + k, t) for k, t in enumerate(crowd)], "doc_id long, text string")
    both = docs.select("doc_id", "text").union(more)
    sets = {}
    for k, text in rows(both):
        own = words(lower(text))
        sets[k] = {tuple(own[j:j + 4]) for j in range(max(len(own) - 3, 1))} if own else set()
    root = {k: k for k in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {k: low if r == high else r for k, r in root.items()}
    got = near_duplicates(both, words=4, percent=85).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in got} == {
        (k, len(sets[k]), root[k]) for k in sets}
    assert len(got) == both.count()


def test_character_classes_take_little_memory():
    code = """if True:
        import resource
        from tillroll.llm.pretokens import character_classes
        peak = lambda: resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
        before = peak()
        character_classes()
        print(peak() - before)"""
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, check=True, text=True)
    assert int(done.stdout) < 150_000  # kB


def test_sets_that_share_a_key_come_as_pairs_or_crowds(spark):
    # Made up: groups of 1 to 30 texts with one word changed, so crowds go on over many batches.
    made = [(100 * n + k, " ".join([*[f"g{n}w{i}" for i in range(40)], f"end{k}"]))
            for n in (1, 2, 3, 12, 13, 14, 30) for k in range(n)]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    values, first = shingle_sets(Words(pa.array([t for _, t in made])), 4)
    ids, members = sketch_join.set_ids(values, first), {}
    for row, key in zip(*(x.tolist() for x in sketch_join.part_keys(values, first, 85))):
        members.setdefault(key, set()).add(int(ids[row]))
    want = Counter()
    for key, own in members.items():
        want.update([(key, a, None) for a in own] if len(own) > sketch_join.FEW
                    else [(None, *p) for p in itertools.combinations(sorted(own), 2)])
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    try:
        for rows_a_batch in (1, 7, 10_000):
            spark.conf.set(size, rows_a_batch)
            assert Counter(map(tuple, sketch_join.SketchJoin(docs, 4, 85).meetings().collect())) == want
    finally:
        spark.conf.set(size, before)


def test_components_of_a_chain(spark, scratch):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(90, 91)], "a long, b long")
    got = {(r["node"], r["root"]) for r in connected(links, scratch).collect()}
    assert got == {(k, 0) for k in range(41)} | {(90, 90), (91, 90)}


def test_nearest_vectors(spark):
    random = np.random.default_rng(1)
    made = [(k, random.standard_normal(8).tolist()) for k in range(600)]
    made += [(600 + k, made[0][1]) for k in range(20)]
    made += [(700, None), (750, [0.0] * 8), (800, [float("nan")] * 8), (850, [None] * 8)]
    good = np.array([v for _, v in made[:620]])
    unit = good / np.sqrt((good * good).sum(1))[:, None]
    got = nearest(spark.createDataFrame(made, "vec_id long, embedding array<double>"),
                  F.col("vec_id") % 50 == 0).collect()
    found = {(r["query_id"], r["vec_id"]) for r in got}
    score = np.round(unit @ unit.T, 12)
    want = {(q, v) for q in range(0, 620, 50)
            for v in [v for v in np.lexsort((np.arange(620), -score[q])).tolist() if v != q][:5]}
    assert len(found & want) >= 0.9 * len(want) and len(got) == len(want)
    assert {v for q, v in found if q == 0} == {600, 601, 602, 603, 604}


def recall(spark, vectors, every, **settings):
    """Share of the true five nearest that are found for every ``every``-th vector."""
    unit = vectors / np.sqrt((vectors * vectors).sum(1))[:, None]
    asked = np.arange(0, len(unit), every)
    score = unit[asked] @ unit.T
    score[np.arange(len(asked)), asked] = -2
    want = {(int(q), int(v)) for q, own in zip(asked, np.argsort(-score, 1)[:, :5]) for v in own}
    table = spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(unit)), "embedding": list(vectors)}))
    got = nearest(table, F.col("vec_id") % every == 0, **settings).collect()
    return len(want & {(r["query_id"], r["vec_id"]) for r in got}) / len(want)


def test_nearest_among_almost_equal_vectors(spark):
    random = np.random.default_rng(3)
    made = random.standard_normal(64) + 0.001 * random.standard_normal((1000, 64))
    assert recall(spark, made, 50) >= 0.9


def test_nearest_search_goes_on_while_it_finds_more(spark):
    made = np.random.default_rng(4).standard_normal((12_000, 16))
    assert recall(spark, made, 100, keep=8, circles=(60,)) >= 0.97


def test_language_model_scores(docs):
    learn = F.col("doc_id") % 3 != 0
    texts = [(k, [*words(lower(t)), "\n"]) for k, t in rows(docs)]
    count = Counter(w for k, own in texts if k % 3 for w in own)
    total, floor = sum(count.values()), sum(count.values()) + 0.1 * (len(count) + 1)
    want = {k: (len(own), sum(w in count for w in own),
                sum(math.log10((count[w] + 0.1) / floor) for w in own)) for k, own in texts}
    for r in score_texts(docs, learn).collect():
        n, known, base = want[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (n, known, total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0


def test_mixing_weights_are_fitted_to_every_word(spark):
    # Made up: common words of one kind and, as rare ones, words of another.
    made = [(k, f"w{k:05d}".encode() if k % 2 else f"{k * k}-x".encode(), 1 + k % 9) for k in range(400)]
    vocabulary = spark.createDataFrame(made, "hash long, word binary, n long")
    weights = learn_mixer(vocabulary.repartition(5)).weights
    assert weights == pytest.approx(learn_mixer(vocabulary.coalesce(1)).weights, abs=1e-3)
    assert np.abs(weights - learn_mixer(vocabulary.where("hash < 200")).weights).max() > 0.01


def test_classifiers_tell_held_out_documents_apart(spark):
    # Made up: bad texts carry symbols, toxic ones a listed word, sometimes in disguise.
    random = np.random.default_rng(2)
    made, labels = [], []
    for k in range(400):
        own = [f"w{n}" for n in random.integers(0, 300, 60)]
        bad, toxic = k % 4 == 0, k % 5 == 0
        if toxic:
            own[7] = own[30] = "idiot" if k % 3 else "1d\u0456ot"
        made.append((k, ("%%% " if bad else " ").join(own)))
        labels.append((k, int(not bad), int(toxic)))
    docs = spark.createDataFrame([*made, (1000, None), (1001, "")], "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    learn = F.col("doc_id") % 2 == 1
    learn = learn | (F.col("doc_id") % 8 == 0)
    quality = {r[0]: r[1] for r in score_quality(docs, known, learn).select("row.doc_id", "predicted").collect()}
    toxicity = {r["doc_id"]: r["predicted"] for r in score_toxicity(docs, known, learn).collect()}
    held_out = [x for x in labels if x[0] % 2 == 0 and x[0] % 8]
    assert np.mean([quality[k] == q for k, q, _ in held_out]) > 0.95
    assert np.mean([toxicity[k] == t for k, _, t in held_out]) > 0.95
    assert folded("1D\u0456OT!") == " idiot "


@pytest.mark.parametrize("name", ["tokens", "pack", "mix", "rules", "groups", "model", "nearest", "chat"])
def test_empty_tables_give_empty_results(spark, docs, tokenizer_json, name):
    none = docs.limit(0)
    made = {
        "tokens": lambda: count_tokens(none, tokenizer_json),
        "pack": lambda: pack_documents(none, tokenizer_json),
        "mix": lambda: mix_report(none),
        "rules": lambda: judge(none),
        "groups": lambda: near_duplicates(none),
        "model": lambda: score_texts(none, F.lit(True)),
        "nearest": lambda: nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"),
                                   F.lit(True)),
        "chat": lambda: conversation_digests(spark.createDataFrame(
            [], "conv_id long, turn long, role string, text string")),
    }[name]()
    assert made.count() == 0


def test_token_counts_of_all_characters(tokenizer_json):
    library, transducer = Tokenizer.from_str(tokenizer_json), Transducer(tokenizer_json)
    every = [chr(c) for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000]
    random = np.random.default_rng(4)
    texts = ["".join(every[k:k + 300]) for k in range(0, 0x32000, 300)]
    texts += ["".join(random.choice(every[:0x12000], 60)) for _ in range(2000)] + ["\U00011dda銌"]
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert transducer.count(pa.array(texts)).tolist() == want


def test_exceptions_end_with_a_word_and_accents_are_folded():
    lexicon = Lexicon({"trash": 2.0, "clown": 2.0, "idiot": 3.0}, ("trash can", "clown fish"))
    found = lexicon.automaton()
    weight = lambda text: evidence(folded(text), found)[2]
    assert [weight(t) for t in ("a trash can", "Clown fish, trash can!", "a trash candidate",
                                "clown fishing", "an ídiot", "an idiót", "trash can idiot")
            ] == [0, 0, 2, 2, 3, 3, 3]
