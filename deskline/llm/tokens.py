"""Token ids of texts by a public tokenizer whose tokens never span white space.

Texts are cut where no token can span the cut: around words and, if the
tokenizer splits words by kinds of characters, between letters, digits and
punctuation.  Each distinct part is encoded once and then looked up by its
hash, which is many times faster than encoding whole texts and gives the same
ids.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from deskline.llm.words import hash_slices

#: Parts of texts kept between batches; the store is emptied when it is full.
KEPT_PARTS = 1_000_000
#: Texts are best encoded in groups of about so many bytes, whose parts are in memory at once.
GROUP_BYTES = 1 << 19
#: New parts are encoded in strings of so many, with a mark between them that has one id.
JOINED = 64
_MARK = "\x01"
#: How the tokenizer splits words, if letters, digits and punctuation can be encoded apart.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ſ]+")
_SPACE, _LETTER, _DIGIT, _SIGN, _OTHER = range(5)


def _kinds() -> np.ndarray:
    """The kind of each byte.  Bytes of U+00C0 to U+017F count as letters; an apostrophe may belong to the letters after it,
    and special tokens begin with <."""
    kinds = np.full(256, _OTHER, np.uint8)
    for kind, some in ((_SIGN, range(33, 127)), (_DIGIT, b"0123456789"), (_LETTER, range(65, 91)), (_LETTER, range(97, 123)),
                       (_LETTER, range(0x80, 0xC0)), (_LETTER, (0xC3, 0xC4, 0xC5)), (_SPACE, b" \t\n\v\f\r"), (_OTHER, b"'<")):
        kinds[list(some)] = kind
    return kinds


_KINDS = _kinds()
#: Signs among those letters, and one that becomes a letter and a sign in lower case: first and second byte.
_NO_LETTERS = ((0xC3, 0x97), (0xC3, 0xB7), (0xC4, 0xB0))


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in ``folder``, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class KnownIds:
    """Ids of parts of texts; each distinct part is solved once."""

    def __init__(self, solve: Callable[[list[bytes]], list[bytes]]):
        self.solve = solve
        self._clear()

    def _clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # sorted
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, "<u4")

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.hashes, hashes)
        found = np.zeros(len(hashes), bool)
        inside = at < len(self.hashes)
        found[inside] = self.hashes[at[inside]] == hashes[inside]
        return at, found

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): the ids of part i are ``ids[bounds[i]:bounds[i + 1]]``."""
        distinct, first, part = np.unique(hash_slices(data, starts, ends, fold=False), return_index=True, return_inverse=True)
        at, found = self._find(distinct)
        if not found.all():
            if len(self.hashes) + len(distinct) > KEPT_PARTS:
                self._clear()
                at, found = self._find(distinct)
            new = first[~found]
            raw = data.tobytes()
            solved = self.solve([raw[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())])
            lengths = np.fromiter(map(len, solved), np.int64, len(solved)) // 4
            places = at[~found]
            self.hashes = np.insert(self.hashes, places, distinct[~found])
            self.starts = np.insert(self.starts, places, len(self.ids) + np.cumsum(lengths) - lengths)
            self.lengths = np.insert(self.lengths, places, lengths)
            self.ids = np.concatenate((self.ids, np.frombuffer(b"".join(solved), "<u4")))
            at = np.searchsorted(self.hashes, distinct)
        at = at[part]
        lengths = self.lengths[at]
        bounds = np.concatenate(([0], np.cumsum(lengths)))
        return self.ids[np.repeat(self.starts[at] - bounds[:-1], lengths) + np.arange(bounds[-1])], bounds


class WordEncoder:
    """Encodes texts to ids as little-endian unsigned 32-bit bytes, without special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        steps = (spec.get("normalizer") or {}).get("normalizers") or []
        splits = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        lower = {"type": "Lowercase"}
        self.splits = lower in steps and splits[0].get("pattern") == {"Regex": _SPLIT}
        # White space is squeezed by one step, but tokens leave it out anyway.
        steps[:] = [s for s in steps if (s.get("pattern"), s.get("content")) != ({"Regex": r"\s+"}, " ")]
        self.tokenizer = self.plain = Tokenizer.from_str(json.dumps(spec))
        if self.splits:  # parts of one kind need no splitting
            steps[:] = [lower]
            splits[0] = {"type": "WhitespaceSplit"}
            self.plain = Tokenizer.from_str(json.dumps(spec))
        self.mark = np.uint32(self.tokenizer.encode(_MARK, add_special_tokens=False).ids[0])
        self.known = KnownIds(self._solve)

    def _solve(self, parts: list[bytes]) -> list[bytes]:
        """The ids of each part, encoded many at a time."""
        out = [b""] * len(parts)
        texts = [part.decode() for part in parts]
        letters: list[int] = []
        others: list[int] = []
        for i, text in enumerate(texts):
            if _MARK in text:
                out[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            else:
                (letters if _LETTERS.fullmatch(text) else others).append(i)
        for tokenizer, places in ((self.plain, letters), (self.tokenizer, others)):
            groups = [places[at:at + JOINED] for at in range(0, len(places), JOINED)]
            joined = [f" {_MARK} ".join([texts[i] for i in some]) for some in groups]
            for some, encoded in zip(groups, tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
                ids = np.array(encoded.ids, "<u4")
                cuts = [-1, *np.flatnonzero(ids == self.mark).tolist(), len(ids)]
                data = ids.tobytes()
                for i, start, end in zip(some, cuts[:-1], cuts[1:], strict=True):
                    out[i] = data[4 * start + 4:4 * end]
        return out

    def _parts(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(data, starts, ends) of all parts, with A-Z in lower case where that changes no ids.

        Words with other characters than Latin letters, digits and signs stay as they are.
        """
        kinds = _KINDS[data]
        if self.splits:
            leads = np.flatnonzero((data == 0xC3) | (data == 0xC4))
            for one, two in _NO_LETTERS:
                kinds[leads[(data[leads] == one) & (data[leads + 1] == two)]] = _OTHER
            other = np.flatnonzero(kinds == _OTHER)
        else:
            other = np.flatnonzero(kinds)
        if len(other):
            gaps = np.flatnonzero(kinds == _SPACE)
            after = np.unique(np.searchsorted(gaps, other))  # each text ends with white space
            change = np.zeros(len(data) + 1, np.int8)
            change[np.where(after > 0, gaps[after - 1] + 1, 0)] = 1
            change[gaps[after]] -= 1
            kinds[np.cumsum(change[:-1], dtype=np.int8).view(bool)] = _OTHER
        data = data | ((kinds == _LETTER) & (data < 0x80)).view(np.uint8) << 5
        cut = (kinds[1:] != kinds[:-1]) | (kinds[1:] == _DIGIT)
        starts = np.concatenate(([0], np.flatnonzero(cut) + 1))
        ends = np.append(starts[1:], len(data))
        filled = kinds[starts] != _SPACE
        return data, starts[filled], ends[filled]

    def encode(self, text: str | None) -> bytes:
        """The ids of one text; a missing text has none."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text, with new parts encoded together."""
        if not texts:
            return []
        encoded = [(t or "").encode() for t in texts]
        data, starts, ends = self._parts(np.frombuffer(b"\n".join([*encoded, b""]), np.uint8))
        ids, bounds = self.known.look_up(data, starts, ends)
        cuts = 4 * bounds[np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in encoded)]))]
        whole = ids.tobytes()
        return [whole[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]


@lru_cache(1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks that a process runs, so that each finds the parts that earlier ones have met."""
    return WordEncoder(path)
