"""SentencePiece encoding and decoding with numpy.

Encoding follows byte-pair merging of a trained model: of all neighbouring
symbols in a word, the pair whose joined piece has the best rank merges first,
the leftmost before equals. Here all words of a portion of text merge at once.
Their symbols lie in one flat array; each round finds the best rank of each
word, merges every place that has it, and compacts the array, until no pair in
any word can merge. A word that a worker has encoded before is not encoded again.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from fleetlens.llm.text import CACHED_WORDS, Numbers, gather, offsets, portions

SPACE = "▁"  # stands for a blank inside pieces
NO_RANK = np.iinfo(np.int32).max


def _replace_bytes(error: UnicodeError) -> tuple[str, int]:
    """One replacement character for each byte that isn't UTF-8."""
    return "�" * (error.end - error.start), error.end


class PieceModel:
    """Merge tables and piece texts of a SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        loaded = SentencePieceProcessor(model_proto=model)
        size = loaded.get_piece_size()
        names = [loaded.id_to_piece(i) for i in range(size)]
        special = [loaded.is_control(i) or loaded.is_unknown(i) for i in range(size)]
        is_byte = [loaded.is_byte(i) for i in range(size)]
        ids = {p: i for i, p in enumerate(names) if not special[i] and not is_byte[i]}
        self.end_id = loaded.eos_id()
        self.longest = max(map(len, ids))
        scores = np.array([loaded.get_score(i) for i in range(size)])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)

        pairs, self.deferred = {}, np.zeros(size, bool)
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * size + right] = i
                    for part in (left, right):
                        # After such a part has formed, its better-ranked
                        # extension comes before other places of the part.
                        self.deferred[part] |= self.rank[i] <= self.rank[part]
        # Pieces of one rank wait for each other.
        self.deferred = np.isin(self.rank, self.rank[self.deferred])
        self.size = size
        self._fill_table(np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int32))

        self.char_id = np.full(0x110000, -1, np.int32)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.char_id[ord(piece)] = i
        self.byte_id = np.zeros(256, np.int32)
        texts = []
        for i, name in enumerate(names):
            if is_byte[i]:
                self.byte_id[int(name[3:-1], 16)] = i
                texts.append(bytes([int(name[3:-1], 16)]))
            elif loaded.is_unknown(i):
                texts.append(" ⁇ ".encode())
            else:
                texts.append(b"" if special[i] else name.replace(SPACE, " ").encode())
        self.text_start = offsets(map(len, texts))
        self.text_bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.control = np.array([loaded.is_control(i) for i in range(size)])
        self.led_by_space = np.array([n.startswith(SPACE) for n in names])
        # A word is a run of blanks with what follows. Line ends and tabs stand alone
        # if no piece has them; of long runs of blanks, the longest pieces come off first.
        alone = "".join(c for c in "\n\t" if not any(c in p for p in ids))
        run = max((len(p) for p in ids if not p.strip(SPACE)), default=1)
        self.splitter = rf" {{{run}}}(?= )| *[^ {alone}]+|[{alone}]| +" if alone else rf" {{{run}}}(?= )| *[^ ]+| +"

        self._forget()

    def _forget(self) -> None:
        """Drop the encoded words that are kept for later texts."""
        self.known, self.known_pieces, self.known_start = Numbers(), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _fill_table(self, keys: np.ndarray, merged: np.ndarray) -> None:
        """A hash table of pairs with linear probing, at most an eighth full."""
        self.bits = max(4, int(len(keys) * 8).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, -1, np.int32)
        slot, todo, self.probes = self._slot(keys), np.arange(len(keys)), 0
        while len(todo):
            free = todo[self.keys[slot[todo]] < 0]
            _, first = np.unique(slot[free], return_index=True)
            put = free[first]
            self.keys[slot[put]], self.merged[slot[put]] = keys[put], merged[put]
            todo = np.setdiff1d(todo, put, assume_unique=True)
            slot[todo] = (slot[todo] + 1) & ((1 << self.bits) - 1)
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols merges to, or -1."""
        keys = left.astype(np.int64) * self.size + right
        keys[(left < 0) | (right < 0)] = -2
        slot = self._slot(keys)
        out = np.where(self.keys[slot] == keys, self.merged[slot], -1)
        open_ = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] >= 0))
        for _ in range(self.probes):
            if not len(open_):
                break
            slot[open_] = (slot[open_] + 1) & ((1 << self.bits) - 1)
            held = self.keys[slot[open_]]
            out[open_] = np.where(held == keys[open_], self.merged[slot[open_]], -1)
            open_ = open_[(held != keys[open_]) & (held >= 0)]
        return out

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's symbols to the end; ``word`` numbers the words in order.

        Returns the symbols that remain and their words.
        """
        done: list[tuple[np.ndarray, np.ndarray]] = []
        joined = np.full(len(symbols), -1, np.int32)  # of a symbol with the next
        inside = np.flatnonzero(word[:-1] == word[1:])
        joined[inside] = self._join(symbols[inside], symbols[inside + 1])
        while len(symbols):
            rank = np.where(joined >= 0, self.rank[joined], NO_RANK)
            first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            length = np.diff(np.append(first, len(word)))
            best = np.repeat(np.minimum.reduceat(rank, first), length)
            live = best != NO_RANK
            if not live.all():
                done.append((symbols[~live], word[~live]))
                symbols, word, joined, rank, best = (x[live] for x in (symbols, word, joined, rank, best))
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == best)
            same = np.concatenate(([False], word[at[1:]] == word[at[:-1]]))
            gap = np.where(same, np.diff(at, prepend=at[0]), NO_RANK)
            # Places that overlap merge alternately, from the left.
            run_start = np.maximum.accumulate(np.where(gap > 1, np.arange(len(at)), 0))
            take = (np.arange(len(at)) - run_start) % 2 == 0
            take &= ~self.deferred[joined[at]] | (gap > self.longest)
            at = at[take]
            symbols[at] = joined[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            moved = np.cumsum(keep) - 1
            symbols, word, joined = symbols[keep], word[keep], joined[keep]
            at = moved[at]
            changed = np.zeros(len(symbols), bool)
            changed[at] = changed[np.maximum(at - 1, 0)] = True
            stale = np.flatnonzero(changed)
            joined[stale] = -1
            inside = stale[stale < len(word) - 1]
            inside = inside[word[inside] == word[inside + 1]]
            joined[inside] = self._join(symbols[inside], symbols[inside + 1])
        if not done:
            return symbols, word
        symbols, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def encode_words(self, distinct: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of each word, one after another, and where each word's begin."""
        chars = np.frombuffer("".join(distinct).replace(" ", SPACE).encode("utf-32-le"), np.uint32)
        word = np.repeat(np.arange(len(distinct)), [len(w) for w in distinct])
        symbols = self.char_id[chars]
        strange = symbols < 0
        if strange.any():  # a character without a piece: numbered below -1 until the end
            symbols[strange] = -2 - chars[strange].astype(np.int32)
        symbols, word = self.merge(symbols, word)
        if strange.any():
            found = np.unique(symbols[symbols < 0])
            raw = [[self.byte_id[b] for b in chr(-2 - s).encode()] for s in found]
            width = np.ones(len(symbols), np.int64)
            negative = np.flatnonzero(symbols < 0)
            which = np.searchsorted(found, symbols[negative])
            size = np.array([len(r) for r in raw])
            width[negative] = size[which]
            start = offsets(width)
            out = np.repeat(symbols, width)
            flat, begin = np.concatenate([np.array(r, np.int32) for r in raw]), offsets(size)
            out[gather(start[negative], width[negative])] = flat[gather(begin[which], size[which])]
            symbols, word = out, np.repeat(word, width)
        return symbols, np.searchsorted(word, np.arange(len(distinct) + 1))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of whole texts, each closed by the end id, and their offsets."""
        find = re.compile(self.splitter).findall
        if len(self.known) >= CACHED_WORDS:
            self._forget()
        before = len(self.known)
        codes, counts = [], []
        for text in texts:
            found = find(" " + text.replace(SPACE, " ")) if text else []
            counts.append(len(found))
            codes.append(self.known.of(found))
        code = np.concatenate(codes) if codes else np.zeros(0, np.int64)
        if not len(code):
            return np.full(len(texts), self.end_id, np.int32), np.arange(len(texts) + 1)
        if len(self.known) > before:
            pieces, start = self.encode_words(list(islice(self.known, before, None)))
            self.known_start = np.concatenate((self.known_start, start[1:] + len(self.known_pieces)))
            self.known_pieces = np.concatenate((self.known_pieces, pieces))
        size = np.diff(self.known_start)[code]
        flat = self.known_pieces[gather(self.known_start[code], size)]
        ends = np.concatenate(([0], np.cumsum(size)))[offsets(counts)[1:]]
        flat = np.insert(flat, ends, self.end_id)
        return flat.astype(np.int32), np.concatenate(([0], ends + np.arange(1, len(texts) + 1)))

    def decode(self, ids: np.ndarray, start: np.ndarray) -> list[str]:
        """Texts of runs of piece ids; the blank that opens the first piece goes."""
        codecs.register_error("each-byte", _replace_bytes)
        size = np.diff(self.text_start)[ids]
        flat = self.text_bytes[gather(self.text_start[ids], size)]
        begin = np.concatenate(([0], np.cumsum(size)))[start]
        out = []
        for k in range(len(start) - 1):
            first = next((i for i in ids[start[k]:start[k + 1]] if not self.control[i]), None)
            skip = int(first is not None and self.led_by_space[first])
            out.append(flat[begin[k] + skip:begin[k + 1]].tobytes().decode("utf-8", "each-byte"))
        return out


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode whole texts with a SentencePiece BPE model and decode them again.

    ``model_path`` is read where the job is submitted. Returns ``doc_id,
    pieces`` (piece ids, closed by the end id) and ``decoded``, one row for each
    row of ``docs``. Null and empty texts give the end id alone and an empty text.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(PieceModel(file.read()))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            ids, start = model.value.encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(start.astype(np.int32), ids),
                 pa.array(model.value.decode(ids, start), pa.string())],
                ["doc_id", "pieces", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, pieces array<int>, decoded string")
