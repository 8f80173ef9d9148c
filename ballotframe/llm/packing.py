"""Pack tokenised documents into training sequences of a fixed length.

Documents are tokenised whole and cut into pieces no longer than a sequence.
The pieces are dealt at random into groups of about equal size, and each group
is packed by itself, first-fit decreasing: the longest piece goes first, each
into the first sequence with enough room. A tournament tree over the sequences'
room finds that one in logarithmic time.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ballotframe.llm.words import slices
from ballotframe.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Bytes of text dealt to each group on average; a group's tokens are held in one task.
GROUP_BYTES = 16_000_000
#: Characters of text tokenised at a time.
TEXT_HELD = 1 << 20
#: Bytes that a worker spends on remembering the ids of words and of their pieces, which take longer to find
#: again, and what Python needs for each besides its bytes.
WORDS_HELD, PIECES_HELD, WORD_OVERHEAD = 1 << 25, 1 << 26, 150

#: Words of these characters tokenise piece by piece: runs of letters, single digits, runs of marks.
_PLAIN = re.compile(r"[!-&(-~à-öø-ÿ]+")
_PIECES = re.compile(r"[a-zà-öø-ÿ]+|[0-9]|\n|[^a-z0-9à-öø-ÿ\n]+")
#: Stands between the ids of two words; no id has these bytes.
_BREAK = b"\xff\xff\xff\xff"


def _byte_letters() -> dict[int, str]:
    """The characters that byte-level vocabularies write bytes as, for ``str.translate``: printable ones stand for themselves."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in kept]
    return {b: chr(b) for b in kept} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordEncoder:
    """Token ids of texts, as little-endian 32-bit numbers, tokenising the new words of many texts at once.

    For lower-casing byte-level vocabularies that drop white space, so that a
    text's ids are those of its words in order. Words with rarer characters, and
    texts with a special token's name in them, go through the whole tokenizer.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.letters = _byte_letters()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[bytes, bytes] = {}
        self.pieces = {"\n": _BREAK}
        self.words_held = self.pieces_held = 0

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        # Printable ASCII characters are spelled as themselves.
        spelled = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
        ids = [t.id for t in self.tokenizer.model.tokenize(spelled)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _learn(self, words: list[bytes]) -> None:
        """Find the ids of new words. Their pieces are looked up in one go, a line for each word."""
        lower = b"\n".join(words).decode("utf-8").lower().split("\n")
        plain = [_PLAIN.fullmatch(word) is not None for word in lower]
        pieces = _PIECES.findall("\n".join(compress(lower, plain)))
        if self.pieces_held > PIECES_HELD:
            self.pieces, self.pieces_held = {"\n": _BREAK}, 0
        for piece in set(pieces).difference(self.pieces):
            self.pieces[piece] = ids = self._piece(piece)
            self.pieces_held += len(piece) + len(ids) + WORD_OVERHEAD
        found = dict(zip(compress(words, plain), b"".join(map(self.pieces.__getitem__, pieces)).split(_BREAK)))
        found |= {word: self._whole(word.decode("utf-8")) for word, known in zip(words, plain) if not known}
        self.words |= found
        self.words_held += sum(map(len, found)) + sum(map(len, found.values())) + WORD_OVERHEAD * len(found)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        whole = [any(s in text for s in self.special) for text in texts]
        split = [[] if w else text.encode("utf-8").split() for text, w in zip(texts, whole)]
        if self.words_held > WORDS_HELD:
            self.words, self.words_held = {}, 0
        new = set().union(*split).difference(self.words)
        if new:
            self._learn(list(new))
        return [self._whole(t) if w else b"".join(map(self.words.__getitem__, own)) for t, w, own in zip(texts, whole, split)]


@functools.lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """A worker process's encoder, whose words stay known from task to task."""
    return WordEncoder(definition)


def token_pieces(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise every text, end it with ``END_ID`` and cut it into pieces of a sequence's length at most.

    Returns ``key``, ``start`` (tokens of the text before the piece), ``length``,
    ``doc_tokens`` (of the text, its end included) and ``ids``, the piece's ids as
    little-endian 32-bit numbers. A null text is an empty one: it has just its end.
    """
    kind = docs.schema[key].dataType.simpleString()
    end, most = np.array([END_ID], dtype="<u4").tobytes(), 4 * SEQUENCE_TOKENS

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for rows in slices(texts, TEXT_HELD):
                part = batch.slice(rows.start, rows.stop - rows.start)
                whole = [ids + end for ids in encoder.encode(texts[rows])]
                found = [(i, at, ids[at : at + most], len(ids) // 4) for i, ids in enumerate(whole) for at in range(0, len(ids), most)]
                owner, start, ids, total = map(list, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owner)), pa.array([s // 4 for s in start], pa.int64()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(total, pa.int64()), pa.array(ids, pa.binary())],
                    names=[key, "start", "length", "doc_tokens", "ids"],
                )

    return docs.select(key, text).mapInArrow(
        pieces, f"`{key}` {kind}, start long, length long, doc_tokens long, ids binary"
    )


def first_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack the lengths in the given order, each into the first bin with room: its bin and its offset there.

    ``tree[1]`` is the largest room of all bins; the room of bin ``i`` is at
    ``size + i``, and each inner node has the larger room of its two children.
    """
    size = 1 << max(0, int(len(lengths) - 1).bit_length())
    tree = [room] * (2 * size)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        node = 1
        while node < size:
            node *= 2
            node += tree[node] < length
        bins[i], offsets[i] = node - size, room - tree[node]
        tree[node] -= length
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
    return bins, offsets


def pack(pieces: DataFrame, groups: int, key: str = "doc_id", seed: int = 1) -> DataFrame:
    """Give each piece its ``sequence_id`` and its ``offset`` in that sequence; other columns stay.

    The group comes from the piece's place in ``pieces`` and the seed, so null and
    repeated keys are dealt out like others. ``groups`` should grow with the text,
    as a group is held in one task.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def packed(group: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), (key, "ascending"), ("start", "ascending")])
        bins, offsets = first_fit(table["length"].to_numpy(), SEQUENCE_TOKENS)
        table = table.drop_columns("packing_group")
        first = group[0].as_py() << 32
        return table.append_column("sequence_id", pa.array(first + bins)).append_column("offset", pa.array(offsets))

    dealt = F.pmod(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()), F.lit(groups))
    grouped = pieces.withColumn("packing_group", dealt).groupBy("packing_group")
    return grouped.applyInArrow(packed, f"{schema}, sequence_id long, offset long")


def vocabulary(path: str | None = None) -> str:
    """The definition of a tokenizer, by default that of ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def pack_texts(docs: DataFrame, definition: str) -> DataFrame:
    """Tokenise and pack all texts: a row for each piece, with its ids and its place."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return pack(token_pieces(docs, definition), 1 + size // GROUP_BYTES)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into sequences of 2,048 tokens; the ids themselves appear as a checksum."""
    placed = pack_texts(read_table(spark, data_dir, "documents"), vocabulary())
    return placed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
