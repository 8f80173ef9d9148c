"""Token counts against the tokenizer itself. All texts are made up for the tests."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

from ballotframe.llm import token_counts
from ballotframe.llm.packing import vocabulary

TEXTS = [
    "Hello, World's end... I'LL say 1234 times!", "", None, "a" * 3000, "ab" * 2000, "漢字かな　交じり文。" * 300,
    "ab<|endoftext|>cd <|startoftext|>", "é é ΑΣ İ ß \x1c\x85 ​", "🎉🎉 👨‍👩‍👧 𝔘𝔫𝔦", "!!!!!!!!! ------ ......", "same text", "same text",
]


def test_counts_are_those_of_the_tokenizer(spark):
    tokenizer = Tokenizer.from_str(vocabulary())
    docs = spark.createDataFrame([(i if i else None, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int")
    rows = {r.doc_id or 0: r for r in token_counts.count_tokens(docs, vocabulary()).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (rows[i].n_tokens, rows[i].n_bytes, rows[i].over_limit) == (n, len((text or "").encode()), n > 2048)
    assert token_counts.count_tokens(docs.limit(0), vocabulary()).count() == 0


def test_random_words_merge_like_one_by_one():
    tokenizer, counter = Tokenizer.from_str(vocabulary()), token_counts.TokenCounter(vocabulary())
    random = np.random.default_rng(3)
    words = ["".join(random.choice(list("aaabehlnorst'1é"), n)) for n in random.integers(1, 40, 3000)]
    assert counter.count(words)[1] == [len(e.ids) for e in tokenizer.encode_batch(words, add_special_tokens=False)]


def test_forgetting_words_changes_no_count(monkeypatch):
    counter = token_counts.TokenCounter(vocabulary())
    before = counter.count(TEXTS)
    monkeypatch.setattr(token_counts, "WORDS_HELD", 0)
    assert counter.count(TEXTS) == before and counter.count(TEXTS) == before
