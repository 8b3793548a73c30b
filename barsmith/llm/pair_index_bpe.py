"""Byte-level BPE by an index of pair occurrences.

The merge rules of a tokenizer file are applied to all new words of a partition
together.  An index maps every rule's rank to the positions at which its pair
stands.  Ranks are taken in ascending order; a rule merges all of its positions
at once, and the pairs that this forms with the neighbours enter the lists of
their own, higher ranks.  A word is encoded once however often it occurs.

Ascending order is exact when no rule uses a token before a rule makes it, which
holds for every trained merge list and is checked on reading.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from barsmith.llm.text_batches import id_and_text, slices
from barsmith.llm.tokenize_texts import ENCODED_BYTES, TextEncoder

# How byte-level BPE cuts a text into words before merging: English endings, then
# letters, digits or other signs after an optional space, then white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                      r"| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Text that is held before its new words are encoded together.
TOGETHER_BYTES = 16_000_000
# Letters of newer Unicode versions lie from here on; the library decides where to cut around them.
NEWER = regex.compile(r"[\u0530-\U0010FFFF]")
EDGE, GONE = -1, -2


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes in ascending
    order for the characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in visible else next(others)) for byte in range(256)]


class MergeRules:
    """The vocabulary and merge rules of a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: str) -> None:
        file = json.loads(tokenizer_json)
        model, cut = file["model"], file["pre_tokenizer"] or {}
        if (model["type"], cut.get("type"), cut.get("add_prefix_space"), cut.get("use_regex")) != (
                "BPE", "ByteLevel", False, True) or file["normalizer"]:
            raise ValueError("only plain byte-level BPE files are supported")
        vocabulary = model["vocab"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        characters = byte_characters()
        self.of_byte = np.array([vocabulary[c] for c in characters], np.int32)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        rules = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs], np.int64)
        self.left, self.right, self.made = rules.reshape(-1, 3).T.astype(np.int32)
        self.tokens = max([*vocabulary.values(), *self.special.values()]) + 1
        made_at = np.full(self.tokens, -1)
        made_at[self.made] = np.arange(len(pairs))
        if (np.maximum(made_at[self.left], made_at[self.right]) >= np.arange(len(pairs))).any():
            raise ValueError("a merge rule uses a token before another rule makes it")
        codes = self.left * np.int64(self.tokens) + self.right
        self.rank_of_code = np.argsort(codes, kind="stable")
        self.codes = codes[self.rank_of_code]
        byte_of = {c: byte for byte, c in enumerate(characters)}
        self.bytes_of = [b""] * self.tokens
        for token, number in vocabulary.items():
            self.bytes_of[number] = bytes(map(byte_of.__getitem__, token))
        for token, number in self.special.items():
            self.bytes_of[number] = token.encode()

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the rule that merges each pair; -1 where there is none."""
        codes = left * np.int64(self.tokens) + right
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where((self.codes[at] == codes) & (left >= 0) & (right >= 0), self.rank_of_code[at], -1)


class PairIndex:
    """Symbols of many words in one chain, and the positions of every mergeable pair by rank."""

    def __init__(self, rules: MergeRules, words: list[bytes]) -> None:
        self.rules = rules
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        raw = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
        self.ends = np.cumsum(sizes + 1) - 1
        self.symbols = rules.of_byte[raw]
        self.symbols[self.ends] = EDGE
        self.after = np.arange(1, len(raw) + 1, dtype=np.int32)
        self.before = np.arange(-1, len(raw) - 1, dtype=np.int32)
        self.positions: dict[int, list[np.ndarray]] = defaultdict(list)
        self._add(np.arange(len(raw) - 1, dtype=np.int32))

    def _add(self, at: np.ndarray) -> None:
        """Enter the pairs that begin at these positions."""
        ranks = self.rules.ranks(self.symbols[at], self.symbols[self.after[at]])
        known = ranks >= 0
        at, ranks = at[known], ranks[known]
        if not len(at):
            return
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        firsts = [0, *cuts.tolist()]
        for rank, first, last in zip(ranks[firsts].tolist(), firsts, [*firsts[1:], len(at)], strict=True):
            self.positions[rank].append(at[first:last])

    def _apply(self, rank: int, at: np.ndarray) -> None:
        """Merge one rule's pair wherever it still stands."""
        left, right, made = self.rules.left[rank], self.rules.right[rank], self.rules.made[rank]
        at = at[(self.symbols[at] == left) & (self.symbols[self.after[at]] == right)]
        if left == right and len(at) > 1:  # in "aaa" only the first two merge
            at = np.sort(at)
            goes_on = np.concatenate([[False], self.after[at[:-1]] == at[1:]])
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(goes_on, 0, place))) % 2 == 0]
        if not len(at):
            return
        second = self.after[at]
        follower = self.after[second]
        self.symbols[at], self.symbols[second] = made, GONE
        self.after[at], self.before[follower] = follower, at
        earlier = self.before[at]
        self._add(np.concatenate([at, earlier[(earlier >= 0) & (self.symbols[earlier] != made)]]))

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all rules; the number of ids of every word, and all ids one after another."""
        for rank in range(len(self.rules.made)):
            found = self.positions.pop(rank, None)
            if found:
                self._apply(rank, found[0] if len(found) == 1 else np.concatenate(found))
        kept = self.symbols >= 0
        return np.diff(np.cumsum(kept)[self.ends], prepend=0), self.symbols[kept].astype(np.uint32)


class PairIndexParts:
    """Encodes text parts with merge rules and an index of pair occurrences."""

    def __init__(self, rules: MergeRules) -> None:
        self.rules, self.special = rules, list(rules.special)
        self.library = ByteLevel(add_prefix_space=False)
        self.cut = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))))

    def _plain_words(self, part: str) -> list[str]:
        if NEWER.search(part):
            return [part[a:b] for _, (a, b) in self.library.pre_tokenize_str(part)]
        return WORDS.findall(part)

    def _words(self, part: str) -> list[str]:
        """The words of a part; a special token's string is a word of its own."""
        words, done = [], 0
        for found in self.cut.finditer(part):
            words += [*self._plain_words(part[done: found.start()]), found.group()]
            done = found.end()
        return words + self._plain_words(part[done:])

    def encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of every part, and all ids one after another."""
        numbers: dict[str, int] = {}
        everything = "".join(parts)
        cut = self._words if any(s in everything for s in self.special) else self._plain_words
        words = [cut(part) for part in parts]
        which = np.array([numbers.setdefault(w, len(numbers)) for ws in words for w in ws], np.int64)
        sizes, ids = PairIndex(self.rules, [b"" if w in self.rules.special else w.encode()
                                            for w in numbers]).merge()
        for token in self.rules.special.keys() & numbers.keys():
            at = numbers[token]
            ids = np.insert(ids, sizes[:at].sum(), self.rules.special[token])
            sizes[at] = 1
        flat, ends = gathered(ids, np.cumsum(sizes) - sizes, sizes, which)
        n_words = np.fromiter(map(len, words), np.int64, len(words))
        return np.diff(np.concatenate([[0], ends])[np.cumsum(n_words)], prepend=0), flat


def gathered(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
             which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen ranges of ``values`` one after another, and where each of them ends."""
    long = sizes[which]
    ends = np.cumsum(long)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts[which] - (ends - long), long) + np.arange(total)], ends


def encode_texts(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The token ids of every text, as columns ``doc_id`` and ``ids``.

    Null and empty texts have no ids; a null document id stays null; repeated rows
    are repeated; an empty table gives no rows.  Other columns are left out.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(PairIndexParts(MergeRules(tokenizer_json)))

        def finish(held: list) -> Iterator[pa.RecordBatch]:
            for doc_ids, numbered in held:
                ids, offsets = encoder.assemble(*numbered)
                lists = pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([doc_ids, lists], ["doc_id", "ids"])

        held, size = [], 0
        for batch in batches:
            for part in slices(batch, limit=ENCODED_BYTES):
                held.append((part.column("doc_id"), encoder.number(part.column("text"))))
                size += part.nbytes
                if size >= TOGETHER_BYTES:
                    yield from finish(held)
                    encoder.make_room()
                    held, size = [], 0
        yield from finish(held)

    return id_and_text(docs, id_col, text_col).mapInArrow(encode, "doc_id long, ids array<int>")


def decoded_text(ids: str | Column, tokenizer_json: str) -> Column:
    """The text that a column of token ids stands for; bytes that are no character become U+FFFD."""
    @F.arrow_udf("string")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bytes_of = MergeRules(tokenizer_json).bytes_of
        for column in columns:
            numbers, offsets = column.values.to_numpy(), np.asarray(column.offsets).tolist()
            missing = np.asarray(column.is_null()).tolist()
            yield pa.array([None if gone else b"".join(
                map(bytes_of.__getitem__, numbers[start:end].tolist())).decode(errors="replace")
                for gone, start, end in zip(missing, offsets[:-1], offsets[1:], strict=True)], pa.string())

    return decode(ids)
