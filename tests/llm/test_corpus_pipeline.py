"""All stages of the corpus pipeline on a small table. All texts are made up for the test."""

from __future__ import annotations

import numpy as np

import corpus_pipeline


def test_all_stages_from_documents_to_sequences(spark, tmp_path):
    random = np.random.default_rng(4)
    words = ["".join(random.choice(list("abdeghilnorst"), 6)) for _ in range(400)]
    texts = [" ".join(random.choice(words, 120)) for _ in range(40)]
    near = texts[0] + " " + words[0]
    rows = [(i, t, "ab"[i % 2]) for i, t in enumerate(texts)] + [(None, texts[1], "a"), (40, texts[2], "b"), (41, near, "a"), (42, "12 34", "a"), (43, None, None)]
    for name, langs in (("labelled", ["en"] * len(rows)), ("unlabelled", [None] * len(rows))):
        docs = spark.createDataFrame([(*r, lang, len(r[1] or "")) for r, lang in zip(rows, langs)], "doc_id long, text string, source string, lang string, n_chars long")
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        kept = docs
        for stage, function in corpus_pipeline.STAGES[:3]:
            kept = function(spark, kept, f"{tmp_path}/{name}")
            kept.write.parquet(f"{tmp_path}/{name}/{stage}")
            kept = spark.read.parquet(f"{tmp_path}/{name}/{stage}")
        assert kept.count() == len(texts)
        pieces = corpus_pipeline.run(spark, f"{tmp_path}/{name}").collect()
        used = {p.sequence_id: 0 for p in pieces}
        for p in pieces:
            used[p.sequence_id] += p.length
        assert max(used.values()) <= 2048 and sum(p.length for p in pieces) > 40 * 120
