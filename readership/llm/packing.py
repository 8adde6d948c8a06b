"""Pack tokenized documents into training sequences of equal length with little padding.

Each document becomes its token ids and an end id. Full sequences are cut from long documents
at once. What is left of a document goes into a partially filled sequence, chosen by the
sum-of-squares rule: of all fill levels with room for it, take the one after which the squared
numbers of sequences per level add up to least. That keeps levels varied, so that later
documents find a gap that they fill exactly. The numbers are held in an array by level.

At the end of a partition, or when ``MOST_OPEN`` sequences are open, the emptiest ones are cut
up to fill the others, which leaves one partial sequence at most. Partitions are packed on
their own, so nothing is shuffled and the work grows with the documents alone.

Rules: a null text counts as the empty text and gives the end id alone. Repeated ids are packed
as documents of their own. An empty table gives an empty result.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from readership.llm.rows import slices, table, text_of, texts

LENGTH = 4096
END_ID = 2
MOST_OPEN = 1024
#: Words, and pieces of words, whose ids a Python worker remembers, about 200 bytes each.
REMEMBERED = 3 << 19
_MARK = "\x01"
#: The tokenizer's split of lower-case text, for printable ASCII without blanks.
_ASCII_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")


class WordIds:
    """Ids of texts by a tokenizer that treats words between blanks independently.

    The ids of a word are looked up when it was seen before, which is much faster than
    tokenizing it again. A new word is cut into the tokenizer's own pieces (runs of letters in lower
    case, digits, punctuation), of which most were seen in other words.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = re.compile("|".join(re.escape(t) for t in (_MARK, *(t.content for t in self.tokenizer.get_added_tokens_decoder().values()))))
        self.model = self.tokenizer.model
        self.mark = self._pieces(_MARK)[0]
        self.pieces: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {"": b""}

    def _pieces(self, text: str) -> list[str]:
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))]

    def _piece_ids(self, piece: str) -> bytes:
        if piece not in self.pieces:
            if len(self.pieces) >= REMEMBERED:
                self.pieces.clear()
            ids = [token.id for token in self.model.tokenize(piece)]
            self.pieces[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return self.pieces[piece]

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """The ids of new words.

        Words of printable ASCII are cut here by the tokenizer's rule, which is much faster than its own
        general way. Words with special tokens or marks are encoded alone.
        """
        found, others, plain = {}, [], not self.special.search(" ".join(words))
        for word in words:
            if not plain and self.special.search(word):
                found[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
            elif word.isascii() and word.isprintable():
                found[word] = b"".join(map(self._piece_ids, _ASCII_PIECES.findall(word.lower())))
            else:
                others.append(word)
        for start in range(0, len(others), 2000):
            some, ids = iter(others[start:start + 2000]), []
            for piece in self._pieces("".join(f"{w} {_MARK} " for w in others[start:start + 2000])):
                if piece == self.mark:
                    found[next(some)] = b"".join(ids)
                    ids = []
                else:
                    ids.append(self._piece_ids(piece))
        return found

    def __call__(self, documents: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        split = [d.replace("\n", " ").split(" ") for d in documents]
        new = self._learn(list(set().union(*split) - self.known.keys()))
        if len(self.known) + len(new) <= REMEMBERED:
            self.known |= new
            new = {}
        return [b"".join([self.known[w] if w in self.known else new[w] for w in words]) if new else b"".join(map(self.known.__getitem__, words))
                for words in split]


@functools.cache
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


class Packer:
    """Sequences that are being filled. A piece is (document row, start, ids)."""

    def __init__(self, length: int):
        self.length = length
        self.count = np.zeros(length, dtype=np.int64)  # open sequences by fill level
        self.open: list[list[list]] = [[] for _ in range(length)]  # their pieces, by level

    def place(self, piece: tuple) -> Iterator[list]:
        """Put a piece that is shorter than a sequence where it belongs; yields what is full."""
        size = len(piece[2]) // 4
        levels = np.flatnonzero(self.count[:self.length - size + 1])
        after = np.append(self.count, 0)[levels + size] * 2 + (levels + size < self.length)
        change = after - 2 * self.count[levels] + 1
        level = 0
        if len(levels) and change.min() <= 2 * self.count[size] + 1:
            level = int(levels[len(levels) - 1 - change[::-1].argmin()])
        pieces = [] if not level else self.open[level].pop()
        if level:
            self.count[level] -= 1
        pieces.append(piece)
        if level + size == self.length:
            yield pieces
            return
        self.count[level + size] += 1
        self.open[level + size].append(pieces)
        if self.count.sum() > MOST_OPEN:
            yield from self.close()

    def close(self) -> Iterator[list]:
        """Fill the fullest open sequences with pieces cut from the emptiest."""
        left = [pieces for level in self.open for pieces in level]
        self.__init__(self.length)
        while left:
            target = left.pop()
            room = self.length - sum(len(p[2]) // 4 for p in target)
            while room and left:
                row, start, ids = left[0].pop()
                taken = ids[:room * 4]
                target.append((row, start, taken))
                if len(taken) < len(ids):
                    left[0].append((row, start + room, ids[room * 4:]))
                if not left[0]:
                    left.pop(0)
                room -= len(taken) // 4
            yield target


def pack(docs: DataFrame, tokenizer: str | None = None, id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per piece of a document in a sequence.

    ``start`` counts the document's ids before the piece, ``offset`` the sequence's. ``ids`` are
    little-endian 32-bit numbers, ``doc_tokens`` the document's ids with the end id.
    ``tokenizer`` is a file that every executor can read; by default the word-level BPE in the
    folder that the environment variable ``TOKENIZER_DIR`` names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _word_ids(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        packer, end = Packer(length), np.array([END_ID], dtype="<u4").tobytes()
        numbers = iter(range(TaskContext.get().partitionId() << 32, 1 << 63))
        for batch in slices(batches, 2 << 20):
            full = []
            for row, ids in zip(batch.column(0).to_pylist(), encode(texts(batch))):
                ids += end
                cut = len(ids) // 4 // length * length
                document = (row, len(ids) // 4)
                full += [[(document, start, ids[start * 4:(start + length) * 4])] for start in range(0, cut, length)]
                if cut * 4 < len(ids):
                    full += packer.place((document, cut, ids[cut * 4:]))
            yield from sequences(full, numbers)
        yield from sequences(list(packer.close()), numbers)

    def sequences(full: list[list], numbers: Iterator[int]) -> Iterator[pa.RecordBatch]:
        rows = []
        for pieces, number in zip(full, numbers):
            offset = 0
            for (row, total), start, ids in pieces:
                rows.append((row, start, len(ids) // 4, ids, total, number, offset))
                offset += len(ids) // 4
        if rows:
            kinds = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    from pyspark.sql.pandas.types import to_arrow_type
    kind = to_arrow_type(docs.schema[id].dataType)
    names = [id, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    schema = (f"{id} {docs.schema[id].dataType.simpleString()}, start bigint, length bigint, ids binary, doc_tokens bigint, "
              "sequence_id bigint, offset bigint")
    return docs.select(F.col(id), text_of(text).alias("text")).mapInArrow(run, schema)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """The pieces of all documents with a checksum in place of the ids."""
    return pack(docs).withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packing_report(spark: SparkSession, root: str) -> DataFrame:
    """Where each part of every stored document lies in the training sequences."""
    return packed_pieces(table(spark, root, "documents"))
