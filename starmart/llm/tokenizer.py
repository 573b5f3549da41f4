"""A byte-level BPE vocabulary as column functions."""

import base64
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# How the 50k byte-level vocabularies split a text before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_BLOCK_CHARS = 8192
_UP_TO_LAST_WORD = re.compile(r".+(?= \S)", re.DOTALL)


class Tokenizer:
    """Encodes with the ranks in a ``.tiktoken`` file, by default one in the folder that ``TOKENIZER_DIR`` names.

    The file is read here and travels with the tasks. The end-of-text token is the id after the last rank. Long texts
    are encoded in blocks that end before a word, which changes no token. Only a stretch of 8,192 characters without a
    space is cut where it stands, as merging takes quadratic time; it still decodes to the same text.
    """

    def __init__(
        self, rank_file: str | None = None, split_pattern: str = SPLIT_PATTERN
    ):
        if rank_file is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"give a rank file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_RANK_FILE}"
            )
        self._ranks = Path(
            rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        ).read_bytes()
        self._split_pattern = split_pattern

    def encoding(self) -> tiktoken.Encoding:
        fields = self._ranks.split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        return tiktoken.Encoding(
            "corpus",
            pat_str=self._split_pattern,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def encode(self, text: Column) -> Column:
        """The token ids of a text that isn't null, and the end-of-text token."""
        return self._apply(text, list, "array<int>", pa.list_(pa.int32()))

    def count(self, text: Column) -> Column:
        """The number of ids that ``encode`` gives."""
        return self._apply(text, len, "int", pa.int32())

    def _apply(
        self,
        text: Column,
        result: Callable[[list[int]], object],
        kind: str,
        arrow_kind: pa.DataType,
    ) -> Column:
        def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoding = self.encoding()
            for texts in batches:
                yield pa.array(
                    [result(_encode_text(encoding, one.as_py())) for one in texts],
                    arrow_kind,
                )

        return F.arrow_udf(tokenize, kind)(text)


def _encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    ids, start = [], 0
    while start < len(text):
        stop = start + _BLOCK_CHARS
        if stop < len(text) and (words := _UP_TO_LAST_WORD.match(text, start, stop)):
            stop = words.end()
        ids += encoding.encode_ordinary(text[start:stop])
        start = stop
    ids.append(encoding.n_vocab)
    return ids
