"""Token ids by the ``tokenizers`` library, which is asked once per distinct word."""

import json
import os
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE

from cartonledger.llm.words import SegmentCache, get_byte_buffers, is_space, segment

ID_BYTES = 4
_WORDS_PER_CALL = 4_096


class Encoder:
    """A tokenizer file that can be handed to tasks. Special tokens are neither added nor recognised in the text."""

    def __init__(self, tokenizer_path: str) -> None:
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._cuts = (
            _find_word_boundaries
            if _is_plain_byte_level(json.loads(self._definition))
            else _no_boundaries
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets of each text's ids."""
        words = segment(texts, self._cuts)
        data, bounds = get_byte_buffers(
            pa.array(self._cache(words.distinct), pa.large_binary()).take(words.ids)
        )
        return data.view(np.uint32), bounds[words.offsets] // ID_BYTES

    @cached_property
    def _cache(self) -> SegmentCache:
        # A task has one core. The library's own threads would also each keep a word cache beyond the task's end.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        if isinstance(tokenizer.model, BPE):
            tokenizer.model._resize_cache(0)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(words: list[str]) -> Iterator[bytes]:
            for some in batched(words, _WORDS_PER_CALL):
                for encoding in tokenizer.encode_batch_fast(
                    some, add_special_tokens=False
                ):
                    yield array("I", encoding.ids).tobytes()

        return SegmentCache(encode)


def _is_plain_byte_level(definition: dict) -> bool:
    """Whether this is plain byte-level splitting, for which :func:`_word_ends` is exact. Others get whole texts."""
    splitter = definition["pre_tokenizer"] or {}
    return (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and definition["normalizer"] is None
        and all(token["special"] for token in definition["added_tokens"])
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Gaps that byte-level splitting always cuts: before white space that follows none, and after a word's letters."""
    before, after = data[:-1], data[1:]
    visible = (before > 0x20) & (before < 0x7F)
    # No white space is encoded with these first bytes of two-byte and three-byte characters.
    visible[1:] |= (before[:-1] >= 0xC3) & (before[:-1] <= 0xDF)
    visible[2:] |= (before[:-2] >= 0xE4) & (before[:-2] <= 0xEF)
    letter = (before | 0x20 >= ord("a")) & (before | 0x20 <= ord("z"))
    return visible & is_space(after) | letter & (
        (after == ord(".")) | (after == ord(","))
    )


def _no_boundaries(data: np.ndarray) -> np.ndarray:
    return np.zeros_like(data[1:], bool)
