"""Byte-level BPE: whole texts to token ids and back to the exact bytes.

Encoding is done by the tiktoken library with a local rank file. Ids travel as
packed little-endian unsigned 32-bit integers, the layout that training readers
map into memory, so a column of them costs four bytes a token.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .storage import bound_batches

# The split pattern that the public byte-level rank files were trained with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters handed to the tokenizer at once.
PIECE_CHARS = 1 << 16
_BOUNDARY = re.compile(r"(?<=\S)(?=[ \t\r\n])")


@lru_cache(maxsize=4)
def tokenizer(rank_file: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The tokenizer of a rank file (`base64-token rank` a line), loaded once in each process."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text where no token can span the cut.

    No alternative of the split pattern continues from a visible character into
    white space, so the text may be cut there without changing a single id. Text
    without such a place stays in one piece.
    """
    start = 0
    while len(text) - start > size:
        cut = _BOUNDARY.search(text, start + size)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> bytes:
    """Packed ids of the whole text; strings that look like special tokens are ordinary text."""
    return b"".join(
        encoding.encode_to_numpy(piece, disallowed_special=()).astype("<u4").tobytes() for piece in safe_pieces(text)
    )


def decode_ids(encoding: tiktoken.Encoding, packed: bytes) -> bytes:
    """The exact bytes that packed ids stand for, also where they are not valid text."""
    return encoding.decode_bytes(np.frombuffer(packed, "<u4").tolist())


def _with_column(df: DataFrame, source: str, target: str, convert: Callable[[pa.Array], Iterator[bytes]]) -> DataFrame:
    """`df` with the binary column `target` made from `source`, batch by batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.array(convert(batch.column(source)), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, made], [*batch.schema.names, target])

    if target in df.columns:
        raise ValueError(f"the table already has a column {target!r}; name another one")
    bound_batches(df.sparkSession)
    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(target, T.BinaryType())]))


def encode(documents: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """`documents` with the packed token ids of the whole `text` in a new column `ids`.

    A null or empty text has no ids (an empty value, not null). All other columns
    stay. `rank_file` must be readable on every executor.
    """

    def convert(texts: pa.Array) -> Iterator[bytes]:
        encoding = tokenizer(rank_file)
        return (encode_text(encoding, value.as_py() or "") for value in texts)

    return _with_column(documents, text, ids, convert)


def decode(tokens: DataFrame, rank_file: str, ids: str = "token_ids", data: str = "decoded") -> DataFrame:
    """`tokens` with the bytes its packed ids stand for in a new column `data`; null ids give no bytes."""

    def convert(packed: pa.Array) -> Iterator[bytes]:
        encoding = tokenizer(rank_file)
        return (decode_ids(encoding, value.as_py() or b"") for value in packed)

    return _with_column(tokens, ids, data, convert)
