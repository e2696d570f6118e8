"""Byte-level BPE encoding and decoding of whole texts with tiktoken.

The ranks come from a local file in tiktoken's format. Long texts are encoded
in parts, cut only where a white-space run follows other text: no match of the
split pattern reaches over such a place, so the ids are those of the whole text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpilot.llm.tables import map_slices, read

#: Contractions, words, numbers, other symbols (each with one leading space), white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Texts longer than this many characters are encoded in parts.
PART_CHARS = 50_000

_SAFE_CUT = re.compile(r"\S(?=[ \n])")
#: White space that is too long for the split pattern's search; these are the characters of its \s.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """The text in parts of about ``size`` characters, longer where it has no safe place to cut."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    if len(text) <= PART_CHARS:
        return encoding.encode_ordinary(text)
    ids, start = [], 0
    for space in _LONG_SPACE.finditer(text):
        # The pattern takes a run of white space whole, but leaves its last character to a word that follows.
        end = space.end() - (space.end() < len(text))
        ids += [i for part in parts(text[start:space.start()]) for i in encoding.encode_ordinary(part)]
        ids += encoding._encode_single_piece(text[space.start():end])
        start = end
    return ids + [i for part in parts(text[start:]) for i in encoding.encode_ordinary(part)]


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, ids, decoded) per row: the token ids of ``text`` and the bytes they decode to.

    A null text counts as empty and has no ids; repeated rows each give a row;
    other columns are ignored.
    """
    def make():
        encoding = encoder(load_ranks(rank_file))

        def work(doc_ids, texts):
            ids = [encode_text(encoding, text or "") for text in texts]
            return doc_ids, ids, [encoding.decode_bytes(i) for i in ids]
        return work

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), make, "doc_id long, ids array<int>, decoded binary")


def digests(encoded: DataFrame) -> DataFrame:
    """Length and checksum of each document's ids, and the checksum of the decoded bytes."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and checksums of every document; ranks from ``tokenizer_dir`` (TOKENIZER_DIR if not given)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return digests(encode(read(spark, tables_dir, "documents"), os.path.join(folder, RANK_FILE)))
