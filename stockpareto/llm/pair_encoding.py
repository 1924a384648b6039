"""Byte-pair encoding of whole texts through an index of pair occurrences, and the way back.

The words that a task has not met before are laid end to end.  An index maps every
pair of neighbouring symbols that the vocabulary can merge to all its places there.
Pairs are merged in ascending rank, each at all of its places at once, and a merge
adds the pairs that it creates to the lists of their ranks.  A place whose symbols have
changed since it was listed is skipped.  So the work follows the number of merges, not
the number of words times the number of ranks.

Words repeat, so the ids of those met are kept between batches.  A null text counts as
empty.  Every input row gives one row; other columns are ignored, whatever their names.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Strings between white space whose ids a Python worker remembers before it starts afresh.
REMEMBERED = 500_000
#: Texts encoded together.
BATCH = 1024
#: New strings whose words are merged together; bounds the index.
TOGETHER = 50_000
#: Ranks whose places are merged in one step each; later ones have few places.
COMMON = 4000

#: Bytes that byte-level vocabularies write as themselves; the others follow from U+0100 on.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_HIDDEN = [byte for byte in range(256) if byte not in _VISIBLE]
_CHARACTER = {byte: chr(byte) for byte in _VISIBLE} | {byte: chr(256 + k) for k, byte in enumerate(_HIDDEN)}
_BYTE = {ord(character): chr(byte) for byte, character in _CHARACTER.items()}


class PairEncoder:
    """Ids of texts under a byte-level vocabulary that marks word ends and never looks across white space."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        model = parts["model"]
        if not model["end_of_word_suffix"] or model["continuing_subword_prefix"]:
            raise ValueError("only vocabularies that mark word ends are supported")
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self.specials = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        split = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        for kind in "LN":
            split = split.replace(rf"\p{{{kind}}}", "".join(c for c in map(chr, range(256)) if category(c)[0] == kind))
        self.simple = re.compile(split)
        self.inner = np.array([vocabulary[_CHARACTER[byte]] for byte in range(256)])
        self.last = np.array([vocabulary[_CHARACTER[byte] + end] for byte in range(256)])
        # A pair is one number; the symbol after the greatest id stands between words and is in no pair.
        self.gap = self.tokenizer.get_vocab_size()
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        self.ranks = {a * (self.gap + 1) + b: rank for rank, (a, b, _) in enumerate(self.merges)}
        keys = np.fromiter(self.ranks, np.int64, len(self.ranks))
        self.rank_order = np.argsort(keys)
        self.rank_keys = keys[self.rank_order]
        self.known: dict[bytes, bytes] = {}

    def _listed(self, index: dict[int, list[np.ndarray]], places: np.ndarray, pairs: np.ndarray) -> None:
        """Adds places to the lists of the ranks of their pairs."""
        at = np.minimum(np.searchsorted(self.rank_keys, pairs), len(self.rank_keys) - 1)
        fits = np.flatnonzero(self.rank_keys[at] == pairs)
        ranks, places = self.rank_order[at[fits]], places[fits]
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        new = np.flatnonzero(np.diff(ranks, prepend=-1))
        for rank, own in zip(ranks[new].tolist(), np.split(places, new[1:]), strict=True) if len(new) else ():
            index.setdefault(rank, []).append(own)

    def merged(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, none of them empty."""
        gap, size = self.gap, self.gap + 1
        text = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        symbols = self.inner[text]
        symbols[ends - 1], symbols[ends] = self.last[text[ends - 1]], gap
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        index: dict[int, list[np.ndarray]] = {}
        self._listed(index, np.arange(len(symbols) - 1), symbols[:-1] * size + symbols[1:])
        # Low ranks are the common pairs, with many places each; all places of one are merged in one step.
        for rank in range(min(COMMON, len(self.merges))):
            if rank not in index:
                continue
            left, right, joined = self.merges[rank]
            place = np.sort(np.concatenate(index.pop(rank)))
            second = after[place]
            place = place[(symbols[place] == left) & (symbols[second] == right)]
            if left == right:  # of places that overlap, every other one
                taken, free = [], -1
                for k, end in zip(place.tolist(), after[place].tolist(), strict=True):
                    if k != free:
                        taken.append(k)
                        free = end
                place = np.array(taken, np.int64)
            second = after[place]
            third = after[second]
            symbols[place], symbols[second], after[place], before[third] = joined, -1, third, place
            first = before[place]
            self._listed(index, np.concatenate((first, place)),
                         np.concatenate((symbols[first] * size + joined, joined * size + symbols[third])))
        places = {rank: np.concatenate(own).tolist() for rank, own in index.items()}
        found = np.array(self._merge_rare(places, symbols.tolist(), after.tolist(), before.tolist()))
        kept = np.concatenate(([0], np.cumsum(found >= 0)))
        ids, starts = found[found >= 0].astype("<u4").tobytes(), ends - np.fromiter(map(len, words), np.int64, len(words))
        return [ids[4 * a:4 * b] for a, b in zip(kept[starts].tolist(), kept[ends].tolist(), strict=True)]

    def _merge_rare(self, places: dict[int, list[int]], symbols: list[int], after: list[int], before: list[int]) -> list[int]:
        """The symbols after all merges in ``places`` and those that follow from them, one place at a time."""
        size, ranks, active = self.gap + 1, self.ranks, list(places)
        heapify(active)
        while active:
            rank = heappop(active)
            left, right, joined = self.merges[rank]
            for place in sorted(places.pop(rank)):
                second = after[place]
                if symbols[place] != left or symbols[second] != right:
                    continue
                third, first = after[second], before[place]
                symbols[place], symbols[second], after[place], before[third] = joined, -1, third, place
                for at, pair in ((first, symbols[first] * size + joined), (place, joined * size + symbols[third])):
                    if (new := ranks.get(pair)) is not None:
                        if new not in places:
                            places[new] = []
                            heappush(active, new)
                        places[new].append(at)
        return symbols

    def _words(self, text: str) -> list[bytes]:
        """Words of a text without special strings."""
        if text.isprintable() and text.isascii() or text.isalpha() and max(text) <= "\xff":
            return [word.encode() for word in self.simple.findall(text.lower())]
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))
        return [word.translate(_BYTE).encode("latin-1") for word, _ in split]

    def _learn(self, strings: list[bytes]) -> None:
        """Ids of strings without white space: their words are merged together, special strings are single ids."""
        plan: list[list[bytes | int]] = []
        for string in strings:
            text, parts, at = string.decode(), [], 0
            for found in self.specials.finditer(text):
                parts += [*self._words(text[at:found.start()]), self.special[found[0]]]
                at = found.end()
            plan.append(parts + self._words(text[at:]))
        words = list({part for parts in plan for part in parts if isinstance(part, bytes)})
        ids = dict(zip(words, self.merged(words), strict=True)) if words else {}
        ids |= {k: np.array([k], "<u4").tobytes() for k in self.special.values()}
        self.known.update((string, b"".join(map(ids.__getitem__, parts))) for string, parts in zip(strings, plan, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = [text.encode().split() for text in texts]
        new = list(set().union(*split).difference(self.known))
        for at in range(0, len(new), TOGETHER):
            self._learn(new[at:at + TOGETHER])
        return [b"".join(map(self.known.__getitem__, strings)) for strings in split]


@lru_cache(maxsize=2)
def _encoder(definition: str) -> PairEncoder:
    return PairEncoder(definition)


@lru_cache(maxsize=2)
def _spellings(definition: str) -> np.ndarray:
    """Every id's token as the vocabulary writes it."""
    parts = json.loads(definition)
    if parts["decoder"]:
        raise ValueError("only vocabularies without a decoder are supported")
    named = parts["model"]["vocab"] | {token["content"]: token["id"] for token in parts["added_tokens"]}
    names = np.full(max(named.values()) + 1, "", object)
    names[list(named.values())] = list(named)
    return names


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, tokens)`` per input row; ``tokens`` holds the ids as little-endian unsigned 32-bit numbers.

    ``tokenizer_file`` is read here and sent to the tasks.
    """
    definition = Path(tokenizer_file).read_text()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                rows = batch.slice(at, BATCH)
                tokens = _encoder(definition).encode([text or "" for text in rows.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(tokens, pa.binary())], names=["id", "tokens"])

    ids = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return ids.mapInArrow(run, f"id {ids.schema['id'].dataType.simpleString()}, tokens binary")


def decode_tokens(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(id, tokens, text)`` for rows of ``encode_texts``: the tokens' own spellings with blanks between them."""
    definition = Path(tokenizer_file).read_text()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                rows = batch.slice(at, BATCH)
                texts = [" ".join(_spellings(definition)[np.frombuffer(tokens, "<u4")].tolist()) for tokens in rows.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(texts, pa.string())], names=["id", "tokens", "text"])

    return encoded.select("id", "tokens").mapInArrow(
        run, f"id {encoded.schema['id'].dataType.simpleString()}, tokens binary, text string")
