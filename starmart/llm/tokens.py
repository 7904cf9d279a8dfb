"""Encoding whole texts with a `tokenizers` file inside a task."""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starmart.errors import InvalidRequest
from starmart.llm.batches import iter_rows

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_ENCODE_BATCH_SIZE = 128
# Such a fragment needs no splitting, so it can go straight to the merges, which spell a space as this symbol.
_PLAIN_WORD = re.compile(" ?[A-Za-z]+")
_SPACE_SYMBOL = "Ġ"


def read_tokenizer(file: str | None = None) -> str:
    """The definition in a local tokenizer file, by default `DEFAULT_TOKENIZER` in the folder `$TOKENIZER_DIR`.

    It travels with the tasks, so executors need no copy of the file.
    """
    if not file and "TOKENIZER_DIR" not in os.environ:
        raise InvalidRequest("name a tokenizer file or set TOKENIZER_DIR")
    return Path(
        file or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
    ).read_text(encoding="utf-8")


class TokenSpans(NamedTuple):
    """Where each token of a text starts and stops, in code points."""

    starts: np.ndarray
    stops: np.ndarray


def _build_fragment_table(
    fragments: pa.Array, numbers_in: Callable[[str], Iterable[int]]
) -> pa.ListArray:
    # Arrow would hold on to the hash table that found the distinct fragments for as long as the worker lives.
    pa.default_memory_pool().release_unused()
    numbers, ends = array("I"), array("i", [0])
    for (fragment,) in iter_rows(fragments):
        numbers.extend(numbers_in(fragment))
        ends.append(len(numbers))
    return pa.ListArray.from_arrays(np.asarray(ends), np.asarray(numbers))


class Encoder:
    """Gives exactly the tokenizer's encoding of each whole text, without special tokens added.

    A byte-level tokenizer never merges across the end of a word. Its texts are cut there, and each distinct fragment
    of a batch is encoded once, which is about three times as fast. For other tokenizers a fragment is a whole text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(definition)
        splitter = settings["pre_tokenizer"] or {}
        is_plain = not (
            settings["normalizer"]
            or settings["post_processor"]
            or splitter.get("add_prefix_space")
        )
        splits_words = splitter.get("type") == "ByteLevel" and splitter.get(
            "use_regex", True
        )
        self._added_tokens = [
            token["content"].encode() for token in settings["added_tokens"]
        ]
        self._can_cut = (
            is_plain
            and splits_words
            and not any(token.strip().isalpha() for token in self._added_tokens)
        )
        self._merge = self._tokenizer.model.tokenize

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The fragments of some texts, and at which fragment each text after the first begins."""
        contents = [content or b"" for content in texts.cast(pa.binary()).to_pylist()]
        joined = b"".join(contents)
        borders = np.cumsum([0, *map(len, contents)])
        is_cut = np.zeros(len(joined) + 1, bool)
        if self._can_cut and not any(token in joined for token in self._added_tokens):
            data = np.frombuffer(joined, np.uint8)
            letter = (data | 32) - ord("a") < 26
            visible = data - ord("!") < 94
            # No two-byte character from U+00C0 on is white space.
            visible[1:] |= data[:-1] - 0xC3 <= 0xDF - 0xC3
            ends_word = letter[:-1] & ~letter[1:] & (data[1:] < 128)
            is_cut[1:-1] = ends_word | visible[:-1] & (
                (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
            )
        is_cut[borders] = True
        cuts = np.flatnonzero(is_cut).astype(np.int32)
        fragments = pa.StringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(joined)
        )
        return fragments, np.searchsorted(cuts, borders[1:-1])

    def _fragments(self, texts: pa.Array) -> tuple[pa.Array, list[np.ndarray]]:
        """The distinct fragments of a batch, and each text as their numbers."""
        parts = [
            self._cut(texts.slice(start, _ENCODE_BATCH_SIZE))
            for start in range(0, len(texts), _ENCODE_BATCH_SIZE)
        ]
        coded = pa.chunked_array(
            [fragments for fragments, _ in parts], pa.string()
        ).dictionary_encode()
        numbers = pa.chunked_array(
            [chunk.indices for chunk in coded.chunks], pa.int32()
        ).to_numpy()
        spelled, start = [], 0
        for fragments, borders in parts:
            spelled += np.split(numbers[start : start + len(fragments)], borders)
            start += len(fragments)
        return (
            coded.chunks[-1].dictionary if coded.chunks else pa.array([], pa.string())
        ), spelled

    def _ids_in(self, fragment: str) -> Iterable[int]:
        if self._can_cut and _PLAIN_WORD.fullmatch(fragment):
            return [
                token.id for token in self._merge(fragment.replace(" ", _SPACE_SYMBOL))
            ]
        return self._tokenizer.encode(fragment, add_special_tokens=False).ids

    def _offsets_in(self, fragment: str) -> Iterable[int]:
        """The start and stop of each token in turn."""
        return chain.from_iterable(
            self._tokenizer.encode(fragment, add_special_tokens=False).offsets
        )

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The token ids of each text; none for a null."""
        fragments, spelled = self._fragments(texts)
        ids = _build_fragment_table(fragments, self._ids_in)
        for numbers in spelled:
            yield ids.take(numbers).values.to_numpy()

    def spans(self, texts: pa.Array) -> Iterator[TokenSpans]:
        """The offsets of each text's tokens. Tokens that split a character each span all of it."""
        fragments, spelled = self._fragments(texts)
        offsets = _build_fragment_table(fragments, self._offsets_in)
        widths = pc.utf8_length(fragments).to_numpy()
        counts = offsets.value_lengths().to_numpy() // 2
        for numbers in spelled:
            within = offsets.take(numbers).values.to_numpy()
            before = np.repeat(
                np.cumsum(widths[numbers]) - widths[numbers], counts[numbers]
            )
            yield TokenSpans(before + within[0::2], before + within[1::2])
