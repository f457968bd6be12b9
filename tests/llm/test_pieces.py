"""Tokens of text without spaces: the library's own ids, at the cost of ordinary text. The texts are made up."""

from __future__ import annotations

import random
import time

from sentencepiece import SentencePieceProcessor

from glosaflow.llm import jobs, pieces


def test_unspaced_text_is_cut_into_short_words(spark, monkeypatch):
    model, library = pieces.load_pieces(jobs.model_file()), SentencePieceProcessor(model_file=jobs.model_file())
    draw = random.Random(3)
    common = "的一是不了人我在有他这中大来上国个到说们为子和你地出道也时年"
    texts = ["".join(draw.choice(common) for _ in range(20_000)), "".join(draw.choice("acgt") for _ in range(3000)), "ab🙂é\x01," * 50]
    searched: list[int] = []
    best = pieces._best

    known = pieces.Known()
    words = [pieces.WORDS.findall(" " + text) for text in texts]
    monkeypatch.setattr(pieces, "_best", lambda same, model: searched.append(len(same[0])) or best(same, model))
    start = time.process_time()
    pieces._learn(words[0], known, model)
    assert max(searched) < 50 and time.process_time() - start < 1
    monkeypatch.undo()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in pieces.decoded(pieces.encoded(docs, model), model).collect()}
    for number, text in enumerate(texts):
        assert rows[number].tokens == library.encode(text) and rows[number].text == text
