"""SentencePiece encoding and decoding through a table of distinct chunks.

Where no piece of the vocabulary has a white-space marker after another character,
merges never cross the start of a marked word.  A text then falls into marked words,
and its ids are those of its words in order.  Each task keeps a table of the distinct
words it has met, segments a word once, and joins the ids back by position.  The
table belongs to the task, leaves out words over ``LONG_WORD`` characters and is emptied at
``TABLE_CHARACTERS``, so memory stays bounded and no word position is ever shuffled; results
do not depend on it.

A vocabulary with pieces that cross markers is encoded text by text instead.
Defined cases: null is the empty text and has no ids; texts are never cut; equal
texts get equal ids; other columns pass through.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

MARK = "▁"
TABLE_CHARACTERS = 8_000_000
LONG_WORD = 100
TEXTS_AT_ONCE = 500
_CHUNK = re.compile(" +[^ ]*")


class ChunkTable:
    """Of each marked word met: its ids as 32-bit integers in bytes, and the text that they decode to where it differs."""

    def __init__(self, processor: SentencePieceProcessor):
        self.processor = processor
        self.known: dict[str, bytes] = {}
        self.changed: dict[str, str] = {}
        self.characters = 0

    def _segment(self, chunks: list[str]) -> None:
        # The processor puts one marker before a text, which stands for the chunk's own first one, and takes
        # one from the text it decodes.
        mark = [self.processor.piece_to_id(MARK)]
        bare = [chunk[1:] for chunk in chunks]
        ids = [found or mark for found in self.processor.encode(bare, num_threads=1)]
        packed, at = array("i", chain.from_iterable(ids)).tobytes(), 0
        for chunk, text, own, back in zip(chunks, bare, ids, self.processor.decode(ids, num_threads=1)):
            end = at + 4 * len(own)
            self.known[chunk] = packed[at:end]
            at = end
            if back != text:
                self.changed[chunk] = " " + back

    def encode(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """The ids of each whole text, and the text decoded from them."""
        parts = [_CHUNK.findall(" " + text.replace(MARK, " ")) if text else [] for text in texts]
        known, changed = self.known, self.changed
        new = list({chunk for own in parts for chunk in own if chunk not in known})
        self._segment(new)
        ids = [b"".join(map(known.__getitem__, own)) for own in parts]
        back = ["".join(own if changed.keys().isdisjoint(own) else map(changed.get, own, own))[1:] for own in parts]
        for chunk in new:
            if len(chunk) > LONG_WORD:
                del known[chunk]
                changed.pop(chunk, None)
            else:
                self.characters += len(chunk)
        if self.characters > TABLE_CHARACTERS:
            self.known, self.changed, self.characters = {}, {}, 0
        return list(zip(ids, back))


def encode_whole(processor: SentencePieceProcessor, texts: list[str]) -> list[tuple[bytes, str]]:
    """The same, each text in one piece."""
    ids = [processor.encode(text) for text in texts]
    return [(array("i", own).tobytes(), processor.decode(own) if own else "") for own in ids]


def splits_at_markers(processor: SentencePieceProcessor) -> bool:
    """Whether the model encodes a text as its marked words one by one."""
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    probe = " a  b c "
    return (not any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces)
            and ChunkTable(processor).encode([probe]) == encode_whole(processor, [probe]))


def encode(docs: DataFrame, model_path: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the text's piece ids and the text that those ids decode to.

    The model file (under a megabyte) is read once and travels with the tasks.  Input
    columns named like the two new ones are replaced.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    rest = [c for c in docs.columns if c not in (ids, decoded)]
    at = rest.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model)
        convert = ChunkTable(processor).encode if splits_at_markers(processor) else partial(encode_whole, processor)
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(start, TEXTS_AT_ONCE)
                found, back = zip(*convert([value or "" for value in batch.column(at).to_pylist()]))
                offsets = np.cumsum([0, *map(len, found)]).astype(np.int32) // 4
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(back, pa.string())],
                                                 names=[*rest, ids, decoded])

    kept = docs.select(*[f"`{c}`" for c in rest])
    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType())),
                                              T.StructField(decoded, T.StringType())]))
