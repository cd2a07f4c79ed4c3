"""Whole texts to token ids, fast enough for a corpus.

The byte-level vocabulary cuts a text before every single space that a visible
character follows, so the words between such spaces can be encoded one by one.
A batch of texts repeats most of its words: each distinct word is encoded once,
and the ids of all texts are then gathered with array operations.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

#: How the byte-level vocabulary cuts a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The vocabulary's one special token; its id follows those of all others.
END_OF_TEXT = "<|endoftext|>"

#: Texts in which white space touches a space are encoded in one go.
_TOUCHING_SPACE = r" [\s\x0b\x85\pZ]|[\s\x0b\x85\pZ] $"


def default_vocabulary() -> str:
    """The byte-level rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class TextEncoder:
    """Encodes batches of texts with one vocabulary; ``END_OF_TEXT`` in a text is a single id."""

    def __init__(self, vocabulary: str):
        with open(vocabulary, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: max(ranks.values()) + 1})
        self.mark = ranks[b"\r"]

    def batch(self, texts: pa.Array) -> EncodedTexts:
        """Encode an Arrow array of strings; a null text counts as empty."""
        texts = pc.fill_null(texts, "")
        whole = pc.or_(pc.match_substring_regex(texts, _TOUCHING_SPACE), pc.match_substring(texts, END_OF_TEXT))
        words = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        coded = words.values.dictionary_encode()
        starts = np.asarray(words.offsets, dtype=np.int64)
        index = np.array(coded.indices, dtype=np.int64)
        # The first word of a text follows no space, so it has an entry of its own.
        opening = coded.dictionary.take(pa.array(index[starts[:-1]])).to_pylist()
        for i in np.flatnonzero(np.asarray(whole)):
            opening[i] = texts[int(i)].as_py()
        ids, ends = self._words(coded.dictionary.to_pylist())
        own = [self.encoding.encode(word, allowed_special="all") for word in opening]
        index[starts[:-1]] = len(ends) + np.arange(len(own))
        sizes = np.concatenate([np.diff(ends, prepend=0), np.fromiter(map(len, own), np.int64, len(own))])
        ids = np.concatenate([ids, np.fromiter((i for word in own for i in word), np.uint32)])
        return EncodedTexts(starts, index, ids, sizes)

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words, each after a space, one after the other, and where each word's ids end."""
        odd = [i for i, w in enumerate(words) if not w or "\r" in w or w[0].isspace() or w[-1].isspace()]
        apart = {i: np.array(self.encoding.encode_ordinary(" " + words[i]), np.uint32) for i in odd}
        for i in odd:
            words[i] = "x"
        # A carriage return before the space of each word is a token of its own and marks where words begin.
        text = "".join(["\r " + w for w in words])
        ids = np.array(self.encoding.encode_ordinary(text), np.uint32)
        marks = np.flatnonzero(ids == self.mark)
        sizes = np.diff(marks, append=len(ids)) - 1
        ids = np.delete(ids, marks)
        if odd:
            pieces = np.split(ids, np.cumsum(sizes)[:-1])
            for i, own in apart.items():
                pieces[i], sizes[i] = own, len(own)
            ids = np.concatenate(pieces)
        return ids, np.cumsum(sizes)


class EncodedTexts:
    """The ids of a batch of texts, kept by word until they are asked for."""

    def __init__(self, starts: np.ndarray, index: np.ndarray, ids: np.ndarray, sizes: np.ndarray):
        self.starts, self.index, self.ids, self.sizes = starts, index, ids, sizes
        self.begins = np.cumsum(sizes) - sizes

    def lengths(self) -> np.ndarray:
        """Number of ids of each text."""
        total = np.concatenate([[0], np.cumsum(self.sizes[self.index])])
        return total[self.starts[1:]] - total[self.starts[:-1]]

    def texts(self, at_once: int = 256) -> Iterator[np.ndarray]:
        """The ids of each text in turn; ``at_once`` texts are gathered together."""
        lengths = self.lengths()
        for k in range(0, len(lengths), at_once):
            index = self.index[self.starts[k]:self.starts[min(k + at_once, len(lengths))]]
            sizes = self.sizes[index]
            gathered = self.ids[np.repeat(self.begins[index] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
            yield from np.split(gathered, np.cumsum(lengths[k:k + at_once])[:-1])
