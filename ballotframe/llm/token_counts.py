"""Count a tokenizer's tokens in every text by merging all new words at once.

Words are cut into pre-tokens, and the pre-tokens of a batch stand end to end in
one numpy array of symbols. In each round every pre-token merges its pair of
lowest rank, all of them at the same time, until no pair is left to merge. What
counts is how many symbols survive, so no token is ever written out.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ballotframe.llm.packing import vocabulary
from ballotframe.llm.words import slices
from ballotframe.sources.tables import read_table

TOKEN_LIMIT = 2048
#: Characters of text handled at a time, and bytes of words whose counts a task remembers.
TEXT_HELD, WORDS_HELD = 1 << 22, 1 << 25
#: What Python needs for a remembered word besides its bytes.
WORD_OVERHEAD = 100
#: Rank of a pair that never merges.
NEVER = np.int64(1) << 40


class PairMerger:
    """The merge rules of a byte-pair vocabulary, as sorted arrays."""

    def __init__(self, definition: str) -> None:
        model = json.loads(definition)["model"]
        vocab, ending = model["vocab"], model.get("end_of_word_suffix") or ""
        rules = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right = (np.array([vocab[r[side]] for r in rules], np.int64) for side in (0, 1))
        merged = np.array([vocab["".join(r)] for r in rules], np.int64)
        order = np.argsort(left << 32 | right, kind="stable")
        self.pairs, self.ranks, self.merged = (left << 32 | right)[order], order.astype(np.int64), merged
        # The lowest rank of a rule that takes each symbol in: merging can't call for an earlier rule if it is higher.
        self.next_rank = np.full(max(vocab.values()) + 1, NEVER)
        for side in (left, right):
            np.minimum.at(self.next_rank, side, np.arange(len(rules)))
        self.inner = {c: i for c, i in vocab.items() if len(c) == 1}
        self.last = {c: vocab[c + ending] for c in self.inner if c + ending in vocab}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, ``NEVER`` without a rule."""
        if not len(self.pairs):
            return np.full(len(left), NEVER)
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NEVER)

    def survivors(self, tokens: list[str]) -> np.ndarray:
        """For each pre-token, the number of symbols that are left when nothing merges any more."""
        spelled = [[*map(self.inner.get, t[:-1]), self.last.get(t[-1])] for t in tokens]
        spelled = [[s for s in symbols if s is not None] for symbols in spelled]
        left_over = np.array([len(s) for s in spelled], np.int64)
        symbols = np.array([s for own in spelled for s in own], np.int64)
        owner = np.repeat(np.arange(len(tokens)), left_over)
        while len(symbols) > 1:
            rank = np.where(owner[1:] == owner[:-1], self.rank(symbols[:-1], symbols[1:]), NEVER)
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            least = np.minimum.reduceat(np.append(rank, NEVER), starts)
            sizes = np.diff(np.append(starts, len(symbols)))
            # Pre-tokens without a pair to merge are done.
            going = np.repeat(least < NEVER, sizes)
            chosen = (rank == np.repeat(least, sizes)[:-1]) & going[:-1]
            at = self._apart(np.flatnonzero(chosen), owner, rank)
            symbols[at] = self.merged[rank[at]]
            np.subtract.at(left_over, owner[at], 1)
            going[at + 1] = False
            symbols, owner = symbols[going], owner[going]
        return left_over

    def _apart(self, at: np.ndarray, owner: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Of the pairs that begin at ``at``, those that merge now: from the left, none that overlaps the one before.

        If the merged symbol can take part in an earlier rule, only the first pair
        of its pre-token merges, as that rule may come before the next pair.
        """
        run = np.cumsum(np.concatenate([[True], np.diff(at) != 1])) if len(at) else at
        first_of_run = np.searchsorted(run, run)
        even = (np.arange(len(at)) - first_of_run) % 2 == 0
        first = np.concatenate([[True], np.diff(owner[at]) != 0]) if len(at) else even
        return at[first | even & (self.next_rank[self.merged[rank[at]]] > rank[at])]


class TokenCounter:
    """Counts tokens of texts. A word that is met again isn't merged again.

    For vocabularies that drop white space, so that a text's tokens are those of
    its words. The tokenizer's own rules cut a word into pre-tokens.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.merger = PairMerger(definition)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special)) if special else None
        self.words: dict[bytes, int] = {}
        self.held = 0

    def _learn(self, words: set[bytes]) -> None:
        """Count the tokens of new words, all in one go."""
        tokens, counts = [], []
        normalize, cut = self.tokenizer.normalizer.normalize_str, self.tokenizer.pre_tokenizer.pre_tokenize_str
        order = list(words)
        for word in order:
            own = [t for t, _ in cut(normalize(word.decode("utf-8", "replace"))) if t]
            tokens += own
            counts.append(len(own))
        distinct = list(set(tokens))
        size = dict(zip(distinct, self.merger.survivors(distinct).tolist()))
        at = 0
        for word, n in zip(order, counts):
            self.words[word] = sum(map(size.__getitem__, tokens[at : at + n]))
            at += n
        self.held += sum(map(len, order)) + WORD_OVERHEAD * len(order)

    def count(self, texts: list[str | None]) -> tuple[list[int], list[int]]:
        """UTF-8 bytes and tokens of each text; the name of a special token within a text is one token."""
        if self.held > WORDS_HELD:
            self.words, self.held = {}, 0
        sizes, specials, split = [], [], []
        for text in texts:
            encoded, n = (text or "").encode("utf-8"), 0
            sizes.append(len(encoded))
            if self.special and text and self.special.search(text):
                text, n = self.special.subn(" ", text)
                encoded = text.encode("utf-8")
            specials.append(n)
            split.append(encoded.split())
        new = set().union(*split).difference(self.words)
        if new:
            self._learn(new)
        return sizes, [n + sum(map(self.words.__getitem__, own)) for n, own in zip(specials, split)]


def count_tokens(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every row's whole text.

    A null or empty text has no bytes and no tokens. Rows are counted one by one,
    so repeated rows and null keys stay as they are; other columns aren't read.
    ``definition`` is a tokenizer's JSON text.
    """
    kind = docs.schema[key].dataType.simpleString()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(definition)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in slices(texts, TEXT_HELD):
                n_bytes, n_tokens = counter.count(texts[part])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.start : part.stop], pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64())],
                    names=[key, "n_bytes", "n_tokens"],
                )

    found = docs.select(key, text).mapInArrow(counted, f"`{key}` {kind}, n_bytes long, n_tokens long")
    return found.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of every document, to find those that exceed a training sequence."""
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary())
