"""Token ids of whole texts from a public byte-level BPE tokenizer file.

Byte-level BPE splits a text into pieces before merging, and a space that
stands before a visible character always begins a new piece.  A text can
therefore be cut there, and equal parts always get equal ids.  The encoder
has the tokenizer encode each different part once and looks up the rest.
"""

from __future__ import annotations

import ctypes
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
# Text that an encoder gets at once, and one with little room.
ENCODED_BYTES, FEW_BYTES = 4_000_000, 500_000
# Text parts that the tokenizer gets in one string, and strings in one call.
JOINED, AT_ONCE = 200, 20
# Different text parts whose ids an encoder keeps, at about 200 bytes each.  More save time.
REMEMBER = 1_000_000
# Those that stay after a task; an encoder with less room than this keeps none.
KEPT = 500_000

# How byte-level BPE vocabularies write a space.
SPACE = "\u0120"

_SPACE_BEFORE_SPACE = re.compile(r" \s")
_CUT = re.compile(r" (?=\S)")


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON, read on the driver; tasks get the text, not the path."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class _Numbering(dict):
    """Numbers keys in order of first use and remembers the new ones."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list = []

    def __missing__(self, key):
        number = self[key] = len(self)
        self.new.append(key)
        return number


class LibraryParts:
    """Encodes text parts with the tokenizers library.

    A call costs more than a short word, so parts that have one space, their first
    character, are joined; each of them begins at the next id that stands for a space.
    The library gives each of the strings that it gets ``at_once`` to a thread with memory
    of its own.
    """

    def __init__(self, tokenizer_json: str, at_once: int = AT_ONCE) -> None:
        self.at_once = at_once
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.begins = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.begins[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True

    def _ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        # The tokenizer returns much more than ids, so it gets a few texts at a time.
        for first in range(0, len(texts), self.at_once):
            for encoding in self.tokenizer.encode_batch_fast(texts[first: first + self.at_once],
                                                             add_special_tokens=False):
                yield np.array(encoding.ids, np.uint32)

    def encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of every part, and all ids one after another."""
        groups, alone = [[]], False
        everything = "".join(parts)
        special = [s for s in self.special if s in everything]
        for part in parts:
            single = part.rfind(" ") != 0 or (special and any(s in part for s in special))
            if single or alone or len(groups[-1]) == JOINED:
                groups.append([])
            groups[-1].append(part)
            alone = single
        sizes, flat = [], []
        for group, ids in zip(groups, self._ids(["".join(group) for group in groups]), strict=True):
            starts = np.flatnonzero(self.begins[ids]) if len(group) > 1 else np.zeros(len(group), int)
            if len(starts) != len(group):
                raise ValueError("the tokenizer joins a space with the text before it")
            sizes.append(np.diff(starts, append=len(ids)))
            flat.append(ids)
        return np.concatenate(sizes), np.concatenate(flat)


class TextEncoder:
    """Encodes texts and keeps the ids of about ``remember`` different parts.

    ``parts`` encodes new parts.  When too many are known, the later half goes:
    frequent parts are met early.
    """

    def __init__(self, parts, remember: int = REMEMBER) -> None:
        self.encode_parts, self.special = parts.encode_parts, parts.special
        self.remember = remember
        self.numbers = _Numbering()
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)

    def keep(self, keep: int) -> None:
        """Forget all parts but the first ones, which are the frequent ones."""
        early = _Numbering()
        early.update(islice(self.numbers.items(), keep))
        self.numbers = early
        self.starts, self.sizes = self.starts[:keep], self.sizes[:keep]
        self.ids = self.ids[: int(self.sizes.sum())]

    def _parts(self, text: str) -> list:
        """Parts of a text; the first is a tuple, all others follow a space that is left out."""
        if any(s in text for s in self.special):
            return [(text,)]
        parts = _CUT.split(text) if _SPACE_BEFORE_SPACE.search(text) else text.split(" ")
        parts[0] = (parts[0],)
        return parts

    def _learn(self) -> None:
        new = self.numbers.new
        if not new:
            return
        texts = [k[0] if type(k) is tuple else " " + k for k in new]
        sizes, flat = self.encode_parts(texts)
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, flat])
        self.starts = np.concatenate([self.starts, starts])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.numbers.new = []

    def number(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all parts of the texts (no nulls), and how many parts each text has."""
        if len(texts) == 0:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        split = pc.split_pattern(texts.cast(pa.large_string()), " ")
        offsets = np.asarray(split.offsets).astype(np.int64)
        coded = split.flatten().dictionary_encode()
        codes, words = np.asarray(coded.indices), coded.dictionary.to_numpy(False).tolist()
        which = np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words))[codes]
        which[offsets[:-1]] = [self.numbers[(words[code],)] for code in codes[offsets[:-1]].tolist()]
        # White space after a space forms one piece with it; such texts are cut elsewhere.
        odd = np.array([not word or word[0].isspace() for word in words])[codes]
        odd[offsets[:-1]] = False
        odd[offsets[1:] - 1] &= which[offsets[1:] - 1] != self.numbers[""]
        apart = np.diff(np.concatenate([[0], np.cumsum(odd)])[offsets]) > 0
        for special in self.special:
            apart |= np.asarray(pc.match_substring(texts, special))
        n_parts, pieces, done = np.diff(offsets), [], 0
        for row in np.flatnonzero(apart).tolist():
            parts = self._parts(texts[row].as_py())
            pieces += [which[offsets[done]: offsets[row]],
                       np.fromiter(map(self.numbers.__getitem__, parts), np.int32, len(parts))]
            n_parts[row], done = len(parts), row + 1
        return np.concatenate([*pieces, which[offsets[done]:]]), n_parts

    def assemble(self, which: np.ndarray, n_parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of numbered texts one after another, and the n + 1 offsets of the texts."""
        self._learn()
        sizes = self.sizes[which]
        ends = np.cumsum(sizes)
        positions = np.arange(int(ends[-1]) if len(which) else 0)
        ids = self.ids[np.repeat(self.starts[which] - (ends - sizes), sizes) + positions]
        return ids, np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(n_parts)])]

    def make_room(self) -> None:
        """Forget the later half of the parts if there are too many; numbers given before are void."""
        if len(self.numbers) > self.remember:
            self.keep(self.remember // 2)

    def encode(self, texts: pa.Array, end_id: int | None = END_ID) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and the n + 1 offsets of the texts; each text ends in ``end_id``."""
        self.make_room()
        ids, offsets = self.assemble(*self.number(texts))
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def give_back_memory() -> None:
    """Return the process's free memory to the system, where its C library can do so."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


_ENCODERS: dict[int, TextEncoder] = {}


@contextmanager
def encoder_for(tokenizer_json: str, remember: int = REMEMBER) -> Iterator[TextEncoder]:
    """The worker process's encoder of a tokenizer, made on first use.

    After a task it keeps only the more frequent parts.  An encoder with little room is
    dropped, and free memory goes back to the system, so an idle worker stays small.
    """
    key = hash(tokenizer_json)
    if remember < KEPT:
        _ENCODERS.pop(key, None)
        give_back_memory()  # what earlier tasks of this process left
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(LibraryParts(tokenizer_json, 1 if remember < KEPT else AT_ONCE))
    _ENCODERS[key].remember = remember
    try:
        yield _ENCODERS[key]
    finally:
        if remember < KEPT:
            del _ENCODERS[key]
            give_back_memory()
        else:
            _ENCODERS[key].keep(KEPT)
