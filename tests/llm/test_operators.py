"""Training-data operators against plain versions of what they compute, odd rows included."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sample_documents import documents, no_documents
from glosaflow.llm import chat, components, jobs, language, mixing, pieces, private, quality, scoring, sharding, simhash, topk

__all__ = ["documents", "no_documents"]  # fixtures


def texts_of(documents) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in documents.collect()}


def test_golay_keys_meet_for_up_to_four_bits():
    draw = np.random.default_rng(5)
    for wrong in range(5):
        one = draw.integers(-2**63, 2**63 - 1, 300)
        flips = [sum(1 << int(b) for b in draw.choice(64, wrong, replace=False)) for _ in one]
        other = (one.view(np.uint64) ^ np.array(flips, np.uint64)).view(np.int64)
        keys = [set(zip(*(x.tolist() for x in simhash.golay_keys(v)))) for v in (one, other)]
        assert {owner for _, owner in keys[0] & keys[1]} == set(range(300))


def test_near_duplicates_match_all_pairs(spark, documents, no_documents):
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents).collect()}
    marks = {i: int(r.fingerprint, 16) for i, r in rows.items()}
    groups = {i: i for i in marks}
    for _ in groups:
        for i in marks:
            groups[i] = min(groups[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 4)
    assert {i: r.component_id for i, r in rows.items()} == groups
    assert marks[0] == marks[1] == marks[2] == 0 and rows[7].component_id == rows[8].component_id
    assert simhash.near_duplicates(no_documents).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(50)] + [(1000, i) for i in range(1001, 1100)] + [(7, 7)]
    roots = {r.node: r.root for r in components.components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(1, 51)}, **{i: 1000 for i in range(1001, 1100)}} | {
        k: v for k, v in roots.items() if k == v}


def test_personal_data_patterns_and_learned_contexts(spark, no_documents):
    # All addresses and numbers below are made up.
    texts = [None, "", "a@b.c%x@d.e-f.g and x@@y@z.w", "1.2.3.4.5.6.7.8 256.1.1.1", "card 4111 1111 1111 1111.",
             "+1 (988) 555-2485 +12", "9 " * 20_000]
    texts += [f"please call me at +1 555 01{n} 4477 today" for n in range(10, 30)] + ["please call me at 555 013 4499 today"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in private.summary(docs).collect()}
    assert [rows[i].spans for i in range(7)] == [
        "", "", "email:0:5,email:5:15,email:23:28", "ip:0:7,ip:8:15", "card:5:24", "phone:0:17", ""]
    assert rows[27].n_phone == 0 and rows[27].spans == "phone:18:30"
    assert rows[4].base_sha256 == hashlib.sha256(b"card:5:24").hexdigest()
    assert private.redacted(docs).where("doc_id = 27").first().text == "please call me at <phone> today"
    assert private.summary(no_documents).count() == 0


def test_top_scores_match_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = {i: draw.integers(-9, 9, 6 if i % 10 else 4).tolist() for i in range(400)}
    df = spark.createDataFrame([*vectors.items(), (900, None)], "vec_id long, vector array<long>")
    rows = topk.top_scores(df, F.col("vec_id") % 50 == 0, 5).collect()
    for query in range(0, 400, 50):
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], v)), i) for i, v in vectors.items() if i != query)
        got = sorted((r["rank"], -r.score, r.vec_id) for r in rows if r.query_id == query)
        assert [g[1:] for g in got] == scores[:5]
    bad = spark.createDataFrame([([1.0, float("nan")],), ([None, 1.0],), (None,), ([-0.5, 0.25],)], "e array<float>")
    assert [r[0] for r in bad.select(topk.whole_numbers(F.col("e"))).collect()] == [None, None, None, [-512, 256]]


def test_quality_counts_and_verdicts(spark, documents, no_documents):
    trusted = documents.where("doc_id >= 7").select("doc_id")
    # Made up: shouting that no trusted text resembles.
    loud = spark.createDataFrame([(500, " ".join(f"BUY{n}!! $$$" for n in range(60)))], "doc_id long, text string")
    docs = documents.select("doc_id", "text").union(loud)
    texts = texts_of(docs)
    rows = {r.doc_id: r for r in quality.judged(docs, trusted).collect()}
    assert len(rows) == len(texts)
    for i, r in rows.items():
        words = [w.decode() for w in texts[i].encode().split()]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        lines = [x for x in texts[i].split("\n") if x.encode().split()]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert not rows[500].kept and not rows[500].base_failed and all(rows[i].kept for i in range(20, 50))
    assert quality.judged(no_documents, trusted).count() == 0


def test_shards_are_even_and_keep_copies_together(spark, no_documents):
    rows = [(i, f"text {i % 900 if i < 1800 else i} " * (1 + i % 9)) for i in range(4000)] + [(9000 + i, None) for i in range(5)]
    out = sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=4).toPandas()
    loads = out.groupby("shard")["size"].sum()
    assert len(out) == len(rows) and loads.max() < 1.01 * loads.min()
    assert all(sorted(part.slot) == list(range(len(part))) for _, part in out.groupby("shard"))
    texts = {i: t or "" for i, t in rows}
    assert all(s == len(texts[i]) + 1 and c == zlib.crc32(texts[i].encode()) for i, s, c in zip(out.doc_id, out["size"], out.text_crc32))
    out["text"] = out.doc_id.map(texts)
    copies = out[out.groupby("text").doc_id.transform("size") > 1]
    assert copies.groupby("text").shard.nunique().mean() < 1.2
    assert sharding.balanced_shards(no_documents).count() == 0


def test_chat_text_gives_every_turn_back(spark):
    # Made up: turns that hold marks of the template, backslashes and nothing.
    turns = [(1, 2, "assistant", r"\### Assistant: </turn> ok"), (1, 1, "user", "<next/>\\"), (1, 3, "assistant", "####</turn>\n"),
             (2, 0, "as:\n\\k<next/>", ""), (2, 0, None, None), (None, 1, "assistant", "a"), (1, 1, "user", "<next/>\\")]
    out = chat.formatted(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    back = {r.conv_id: [tuple(t) for t in r.turns] for r in out.select("conv_id", chat.parsed(F.col("formatted")).alias("turns")).collect()}
    for conv in (1, 2, None):
        own = sorted((t, r or "", x or "") for c, t, r, x in turns if c == conv)
        assert back[conv] == [(r, x) for _, r, x in own]
    digest = chat.digests(out).where("conv_id = 1").first()
    loss = turns[0][3] + turns[2][3]
    assert (digest.loss_chars, digest.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert digest.n_turns == 4


def test_word_scores_are_exact_and_tree_helps_on_unseen_text(spark, documents, no_documents):
    fold = F.col("doc_id") % 5 == 0
    rows = {r.doc_id: r for r in scoring.scored(documents, fold).collect()}
    tokens = {i: t.encode().lower().split() + [None] for i, t in texts_of(documents).items()}
    counts = Counter(w for i, words in tokens.items() if i % 5 for w in words)
    total, norm = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    for i, r in rows.items():
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.1) / norm) for w in tokens[i]), rel_tol=1e-9)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[i]), sum(w in counts for w in tokens[i]), total)
    unseen = [r for i, r in rows.items() if i % 5 == 0 and i >= 10]
    symbols = sum(len(b" ".join(tokens[r.doc_id][:-1])) + 1 for r in unseen)
    assert sum(r.score for r in unseen) > -symbols * math.log10(30)
    assert scoring.scored(no_documents, fold).count() == 0


def test_tree_scores_match_plain_counts(spark, documents):
    fold = F.col("doc_id") % 5 == 0
    lines = {i: b" ".join(t.encode().lower().split()) + b"\n" for i, t in texts_of(documents).items()}
    seen = [Counter() for _ in range(scoring.DEPTH + 1)]
    for i, line in lines.items():
        padded = b"\n" * scoring.DEPTH + line
        for at in range(scoring.DEPTH, len(padded)) if i % 5 else ():
            for depth, counts in enumerate(seen):
                counts[padded[at - depth:at], padded[at]] += 1
    totals, evidence = Counter(), Counter()
    for counts in seen:
        for (context, _), n in counts.items():
            totals[context] += n
    for depth, counts in enumerate(seen[1:]):
        for (context, symbol), n in counts.items():
            evidence[context] += n * math.log(n / totals[context] / seen[depth][context[1:], symbol] * totals[context[1:]])
    got = {r.doc_id: r.score for r in scoring.scored(documents, fold).collect()}
    for i in (0, 1, 3, 5, 6, 10, 15, 21, 50):
        padded, score = b"\n" * scoring.DEPTH + lines[i], 0
        for at in range(scoring.DEPTH, len(padded)):
            chance = 1 / 256
            for depth, counts in enumerate(seen):
                context = padded[at - depth:at]
                if totals[context] and (not depth or evidence[context] >= scoring.EVIDENCE):
                    chance = (counts[context, padded[at]] + scoring.PRIOR * chance) / (totals[context] + scoring.PRIOR)
            score += math.log10(chance)
        assert math.isclose(got[i], score, rel_tol=1e-5)


def test_tree_keeps_rare_contexts_beside_many_copies(spark):
    # Made up: a phrase in 20 texts, alone and beside a long text with many copies.
    phrase, long = "qzjx vkwq jzxv", "the other one and then another " * 3000
    few = [(i, f"{phrase} {i}") for i in range(21)]
    scores = [scoring.scored(spark.createDataFrame(few + [(100 + i, long) for i in range(copies)], "doc_id long, text string"),
                             F.col("doc_id") == 0).where("doc_id = 0").first().score for copies in (1, 40)]
    assert scores[1] > scores[0] - 3


def test_mix_meets_targets_and_repeats_at_most_three_times(spark, documents, no_documents):
    rows = mixing.mixed_sizes(documents).toPandas()
    texts = texts_of(documents)
    assert (rows["size"] == [len(texts[i].encode().split()) for i in rows.doc_id]).all()
    taken = rows.groupby(rows.source.fillna("~")).agg(taken=("taken", "sum"), target=("target", "first"), size=("size", "sum"))
    assert ((taken.taken - taken.target).abs() <= 1).all() and (rows.taken <= 3 * rows["size"]).all()
    assert math.isclose(taken.target.sum(), rows["size"].sum()) and (taken.target <= 3 * taken["size"] + 1e-6).all()
    assert mixing.mixed_sizes(no_documents).count() == mixing.mixed_documents(no_documents).count() == 0


def test_pieces_are_those_of_merging_and_give_the_text_back(spark, documents, no_documents):
    model = pieces.load_pieces(jobs.model_file())
    library = SentencePieceProcessor(model_file=jobs.model_file())
    texts = texts_of(documents)
    rows = {r.doc_id: r for r in pieces.decoded(pieces.encoded(documents, model), model).collect()}
    assert {i: r.text for i, r in rows.items()} == texts
    # The library can't tell the space mark from a space, so texts that hold it are left out.
    assert all(rows[i].tokens == library.encode(t) for i, t in texts.items() if pieces.SPACE not in t)
    assert pieces.encoded(no_documents, model).count() == 0


def test_pieces_with_scores_have_the_best_sum():
    model = pieces.load_pieces(jobs.model_file())
    model = replace(model, merges=None, scores=-np.random.default_rng(4).integers(1, 99, len(model.ids)).astype(float))
    scores = dict(zip(model.ids.tolist(), model.scores.tolist()))
    known = {model.spelled[i]: s for i, s in scores.items()}
    for word in (" together", " ationthe", " éstand"):
        points = [c.encode() for c in word]
        best = [0.0]
        for end in range(1, len(word) + 1):
            best.append(max(best[k] + known.get(b"".join(points[k:end]), -math.inf) for k in range(end)))
        assert sum(scores[i] for i in pieces.best_pieces([word], model)[0]) == best[-1]


def test_language_of_held_out_texts(spark, no_documents):
    # Made up: words of two invented languages.
    draw = np.random.default_rng(2)
    sounds = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ör", "ung", "ei"]}
    rows = [(i, " ".join("".join(draw.choice(sounds[lang], 3)) for _ in range(12)), lang)
            for i in range(200) for lang in [("aa", "bb")[i % 2]]] + [(900, None, "aa"), (901, "12 !?", "bb"), (902, "", None)]
    out = language.identified(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") % 3 == 0)
    got = {r.doc_id: r for r in out.collect()}
    assert all(got[i].lang_pred == lang and 0.5 < got[i].score <= 1 for i, _, lang in rows[:200])
    assert all((got[i].lang_pred, got[i].score) == ("und", 0) for i in (900, 901, 902))
    assert language.identified(no_documents, F.lit(False)).count() == 0


def test_pipeline_on_tables(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = jobs.table(spark, folder, "documents")
    tokens = corpus_pipeline.run(spark, folder)
    assert 0 < tokens.select("doc_id").distinct().count() < docs.count()
    assert not re.search("doc_id.*doc_id", " ".join(tokens.columns))
