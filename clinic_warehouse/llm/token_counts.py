"""Token counts of texts under a SentencePiece vocabulary.

Texts are encoded in Arrow batches inside Spark tasks, and only the number of
tokens returns. Encoding calls get about the same number of bytes each,
whatever the texts' lengths: short texts are put together, and long ones are
cut where no token can cross the cut.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

# Short pieces keep the encoder's merge queue small, which makes it faster.
PIECE_CHARS = 1_000
BATCH_BYTES = 1 << 20
# The vocabulary writes a space as this character.
SPACE = "▁"
# A space after another character, with text behind it.
_CUT = re.compile(rf"(?<=[^ {SPACE}]) (?=.)", re.DOTALL)


def can_cut(encoder: SentencePieceProcessor) -> bool:
    """Whether texts may be cut at a space that follows another character.

    No token may hold a space after another character, and the encoder must
    put a space before each text, which stands for the one the cut removes.
    """
    tokens = (encoder.id_to_piece(i) for i in range(encoder.get_piece_size()))
    return not any(re.search(f"[^{SPACE}]{SPACE}", t) for t in tokens) and encoder.normalize("a b") == f"{SPACE}a{SPACE}b"


def pieces(text: str, size: int) -> Iterator[str]:
    """``text`` cut at the first safe space after every ``size`` characters."""
    start = 0
    while cut := _CUT.search(text, start + size):
        yield text[start : cut.start()]
        start = cut.end()
    yield text[start:]


def count_batch(encoder: SentencePieceProcessor, texts: pa.Array, piece_chars: int | None) -> np.ndarray:
    """Tokens of each text; a missing text has none. Without ``piece_chars``, texts stay whole."""
    counts = np.zeros(len(texts), np.int64)
    batch: list[str] = []
    owners: list[int] = []
    held = 0

    def encode() -> None:
        np.add.at(counts, owners, [len(ids) for ids in encoder.encode(batch, num_threads=1)])
        batch.clear()
        owners.clear()

    for row, text in enumerate(texts):
        for piece in pieces(text.as_py() or "", piece_chars) if piece_chars else [text.as_py() or ""]:
            batch.append(piece)
            owners.append(row)
            held += len(piece)
            if held >= BATCH_BYTES:
                encode()
                held = 0
    if batch:
        encode()
    return counts


def token_count(text: Column, model_file: str) -> Column:
    """Number of tokens of ``text`` (long), without begin, end or added tokens.

    The vocabulary file is read once, on the driver, and sent with the
    function, so executors need no copy. Null and empty texts have 0 tokens.
    """
    model = Path(model_file).read_bytes()

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = SentencePieceProcessor(model_proto=model)
        size = PIECE_CHARS if can_cut(encoder) else None
        for texts in batches:
            yield pa.array(count_batch(encoder, texts, size))

    return count(text)
