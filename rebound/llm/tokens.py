"""Encoding whole texts with a BPE tokenizer file, remembering words across texts."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words a process keeps; when more come, it starts anew. A million take about 250 MB.
KEPT_WORDS = 1_000_000
#: Characters whose words are looked up together; more take more memory and repeat fewer words.
CHARS_AT_ONCE = 4_000_000
_PER_CALL = 200
_ID_BYTES = 4
_CUTS = (" ", "\n")
_UNKNOWN = 2**32 - 1
_SEGMENT_END = re.compile(r"(?<=\S)(?=\s)")
_WORD_END = "</w>"
# Letters that stay one letter each in lower case, then perhaps ASCII signs but no
# apostrophe: files that mark word ends split this into the letters and the signs.
_PLAIN = re.compile(r"\s?[A-Za-zÀ-ÖØ-öø-įı-ſ]+([!-&(-/:-@\[-`{-~]*)")


class WordCachedEncoder:
    """Token ids of texts, equal to those of encoding each text whole.

    BPE files split a text before they apply merges, and always where white space
    follows something else. So a text is cut before each space and line end, and each
    distinct piece is encoded once. Only where white space follows white space can
    the cut lie within a token; such a text is encoded whole. Special tokens are not
    added; their strings in a text become their ids, as the tokenizers library does
    by default.
    """

    def __init__(self, path: str, kept_words: int = KEPT_WORDS, separator: str = "<|endoftext|>"):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.kept_words = kept_words
        self.separator, self.separator_id = separator, self.tokenizer.token_to_id(separator)
        # Byte-level files keep a space or line end as the first byte of the word after it.
        tokens = self.tokenizer.get_vocab()
        self.opens, self.closes = np.zeros((2, max(tokens.values()) + 1), bool)
        if self.tokenizer.encode(" \n", add_special_tokens=False).ids:
            self.opens[[i for t, i in tokens.items() if t[0] in "\u0120\u010a"]] = True
        else:  # white space is dropped, and the last token of a word may be marked
            self.closes[[i for t, i in tokens.items() if t.endswith(_WORD_END)]] = True
        # A letter before the last signs of a word. Signs of added tokens don't count, so that no cut breaks one.
        added = "'" + "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        signs = "".join(s for s in string.punctuation if s not in added)
        self.last_signs = f"([A-Za-zÀ-ÖØ-öø-ſ])([{re.escape(signs)}]+)$"
        self.words: dict[str, bytes | int | None] = {}  # None: ends in white space

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        return [np.frombuffer(self._joined(t, p), "<u4") for t, p in zip(texts, self._known_parts(texts))]

    def _joined(self, text: str | None, parts: list[str] | None) -> bytes:
        try:
            return b"".join(map(self.words.__getitem__, parts))
        except TypeError:  # no parts, or one without ids
            return self._whole(text)

    def encode_many(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """What ``encode`` returns, in less time for many texts and in more for a few short ones."""
        steps = np.cumsum([len(t or "") for t in texts]) // CHARS_AT_ONCE
        for start, end in pairwise([*np.flatnonzero(np.diff(steps, prepend=-1)), len(texts)]):
            yield from self._encode_columns(texts[start:end])

    def _encode_columns(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Cut texts and join their ids column by column, looking up each distinct word once."""
        if len(self.words) > self.kept_words:
            self.words.clear()
        whole = {k for k, t in enumerate(texts) if t and ("\0" in t or self.separator in t)}
        marked = pa.array(["" if t is None or k in whole else t for k, t in enumerate(texts)], pa.large_string())
        for mark in _CUTS:
            marked = pc.replace_substring(marked, mark, "\0" + mark)
        words, text_ends = _distinct_parts(marked)
        del marked
        # Signs after a word are learned by themselves, not again with every word.
        parts, word_ends = _distinct_parts(pc.replace_substring_regex(words.dictionary, self.last_signs, "\\1\0\\2"))
        ids = self._ids(parts.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids = _joined_ids(_joined_ids(ids, parts, word_ends), words, text_ends)
        data, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
        whole.update((np.searchsorted(ends, np.flatnonzero(data == _UNKNOWN), side="right") - 1).tolist())
        return [np.frombuffer(self._whole(t), "<u4") if k in whole else data[ends[k]:ends[k + 1]] for k, t in enumerate(texts)]

    def _ids(self, words: list[str]) -> pa.LargeListArray:
        """The ids of each word; ``_UNKNOWN`` for one that has none by itself."""
        self._learn([w for w in words if w not in self.words])
        unknown = np.uint32(_UNKNOWN).tobytes()
        found = [unknown if ids is None else ids for ids in map(self.words.__getitem__, words)]
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found))) // _ID_BYTES
        return pa.LargeListArray.from_arrays(np.append(0, ends), np.frombuffer(b"".join(found), "<u4"))

    def segment_counts(self, texts: Sequence[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Characters and tokens of each segment of each text.

        A segment ends before white space that follows something else. Its tokens are
        the same by itself as within the text.
        """
        out = []
        for text, parts in zip(texts, self._known_parts(texts)):
            try:
                tokens = self._known_counts(parts)
            except TypeError:  # no parts, or one without ids
                parts = _SEGMENT_END.split(text)
                tokens = np.fromiter(map(self.count, parts), "<u4", len(parts))
            out.append((np.fromiter(map(len, parts), "<u4", len(parts)), tokens))
        return out

    def count(self, text: str) -> int:
        """The number of tokens of a short text, encoded whole and not remembered."""
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _known_counts(self, parts: list[str]) -> np.ndarray:
        return np.fromiter((len(self.words[p]) // _ID_BYTES for p in parts), "<u4", len(parts))

    def _known_parts(self, texts: Sequence[str | None]) -> list[list[str] | None]:
        """Each text's words, all of them encoded, or None where a text has to be encoded whole."""
        if len(self.words) > self.kept_words:
            self.words.clear()
        parts = [self._split(t) if t else [] for t in texts]
        new = set(chain.from_iterable(p for p in parts if p is not None)).difference(self.words)
        if new:
            self._learn(new)
        return parts

    def _split(self, text: str) -> list[str] | None:
        if "\0" in text or self.separator in text:
            return None
        return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")

    def _whole(self, text: str) -> bytes:
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, new: Iterable[str]) -> None:
        """Encode new words, many to a call."""
        led, plain, ends, other = [], [], [], []
        opens, closes = self.opens.any(), self.closes.any()
        for word in new:
            if word[-1:].isspace():
                self.words[word] = None
            elif opens and word[:1] in _CUTS:
                led.append(word)
            elif closes and (found := _PLAIN.fullmatch(word)):
                plain.append(word)
                ends.append(2 if found[1] else 1)
            else:
                other.append(word)
        if led:  # each word's first token shows where it begins
            ids = self._encoded(led, "")
            starts = np.flatnonzero(self.opens[ids])
            self._keep(led, ids, starts, np.append(starts[1:], len(ids)))
        if plain:  # the last token of the letters, and that of the signs, show where they end
            ids = self._encoded(plain, " ")
            stops = np.flatnonzero(self.closes[ids])[np.cumsum(ends) - 1] + 1
            self._keep(plain, ids, np.append(0, stops[:-1]), stops)
        if other:  # a special token stands after each word
            ids = self._encoded(other, self.separator)
            stops = np.flatnonzero(ids == self.separator_id)
            self._keep(other, ids, np.append(0, stops[:-1] + 1), stops)

    def _encoded(self, words: list[str], after: str) -> np.ndarray:
        runs = [after.join(words[k:k + _PER_CALL]) + after for k in range(0, len(words), _PER_CALL)]
        encoded = self.tokenizer.encode_batch_fast(runs, add_special_tokens=False)
        return np.fromiter(chain.from_iterable(e.ids for e in encoded), "<u4")

    def _keep(self, words: list[str], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        data = ids.tobytes()
        parts = zip((starts * _ID_BYTES).tolist(), (ends * _ID_BYTES).tolist(), strict=True)
        self.words.update((w, data[s:e]) for w, (s, e) in zip(words, parts, strict=True))


def _distinct_parts(marked: pa.LargeStringArray) -> tuple[pa.DictionaryArray, pa.Int32Array]:
    """The parts of all texts, which NUL separates, and where each text's parts begin and end."""
    parts = pc.split_pattern(marked, "\0")
    return parts.flatten().dictionary_encode(), parts.offsets


def _joined_ids(ids: pa.LargeListArray, parts: pa.DictionaryArray, ends: pa.Int32Array) -> pa.LargeListArray:
    """The ids of each text, given those of each distinct part."""
    taken = ids.take(parts.indices)
    return pa.LargeListArray.from_arrays(taken.offsets.take(ends), taken.values)


class WordCounter(WordCachedEncoder):
    """Counts the tokens of segments and remembers only each word's count, which takes less time and memory."""

    def _known_counts(self, parts: list[str]) -> np.ndarray:
        return np.fromiter(map(self.words.__getitem__, parts), "<u4", len(parts))

    def _keep(self, words: list[str], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        self.words.update(zip(words, (ends - starts).tolist(), strict=True))


@lru_cache(maxsize=2)
def encoder(path: str, kept_words: int = KEPT_WORDS) -> WordCachedEncoder:
    """The process's encoder for the tokenizer file at ``path``; workers keep it between tasks."""
    return WordCachedEncoder(path, kept_words)


@lru_cache(maxsize=2)
def counter(path: str, kept_words: int = KEPT_WORDS) -> WordCounter:
    """The process's token counter for the tokenizer file at ``path``; workers keep it between tasks."""
    return WordCounter(path, kept_words)
