"""Subword encoding with merge dropout, and lossless decoding.

Works with the vocabulary of a SentencePiece BPE model with byte fallback.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custometry.llm.arrow_text import text_blocks

_MARK = "▁"  # stands for a space in the vocabulary
_NEVER = np.int32(2**31 - 1)
#: Words of up to so many characters are merged side by side, longer ones singly.
_SHORT = 24


class Vocabulary(NamedTuple):
    """Lookup tables of a vocabulary; ids count from 0.

    ``char_ids`` maps code points to ids, -1 if only bytes can spell them.
    ``pair_keys`` and ``pair_ids`` map a left and right id to the merged id; a pair
    sits in one of two slots. ``order`` ranks merges by score, best first.
    ``spelling`` holds the bytes that an id decodes to.
    """

    char_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ids: np.ndarray
    order: np.ndarray
    byte_ids: np.ndarray
    spelling: list[bytes]

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the merged pairs, -1 for pairs that don't merge."""
        key = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        one, two = _slots(key, len(self.pair_keys))
        return np.where(self.pair_keys[one] == key, self.pair_ids[one],
                        np.where(self.pair_keys[two] == key, self.pair_ids[two], np.int32(-1)))


def _slots(key: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    mixed = key * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed & np.uint64(size - 1), (mixed >> np.uint64(32)) & np.uint64(size - 1)


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece BPE model with byte fallback from a local file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    plain = [i for i in range(len(names))
             if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    ids = {names[i]: i for i in plain}
    if any(_MARK in name.lstrip(_MARK) for name in ids):
        raise ValueError("the vocabulary has pieces that reach over a word's end")
    if not all(model.is_byte(int(i)) for i in byte_ids):
        raise ValueError("the vocabulary has no byte pieces, so some texts could not be decoded")
    char_ids = np.full(0x110000, -1, np.int32)
    for name, i in ids.items():
        if len(name) == 1:
            char_ids[ord(name)] = i
    char_ids[ord(" ")], char_ids[ord(_MARK)] = char_ids[ord(_MARK)], -1
    order = np.full(len(names), _NEVER, np.int32)
    order[sorted(plain, key=lambda i: (-model.get_score(i), i))] = np.arange(len(plain))
    pairs = {ids[name[:k]] << 32 | ids[name[k:]]: i for name, i in ids.items() for k in range(1, len(name))
             if name[:k] in ids and name[k:] in ids}
    keys, values = _two_slot_table(pairs)
    spelling = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace(_MARK, " ").encode() if n in ids
                else b"" for i, n in enumerate(names)]
    return Vocabulary(char_ids, keys, values, order, byte_ids, spelling)


def _load(model_file: str | None) -> Vocabulary:
    return load_vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def _two_slot_table(pairs: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << max(4, (4 * len(pairs)).bit_length())
    keys = np.array(list(pairs), np.uint64)
    one, two = (x.tolist() for x in _slots(keys, size))
    held: dict[int, int] = {}
    for k in range(len(keys)):
        slot, turns = one[k], 0
        while slot in held:  # who sits there moves to its other slot
            k, held[slot] = held[slot], k
            slot = two[k] if slot == one[k] else one[k]
            if (turns := turns + 1) > 500:
                raise ValueError("the merge table can't be laid out")
        held[slot] = k
    table, values = np.full(size, 2**64 - 1, np.uint64), np.full(size, -1, np.int32)
    taken = np.fromiter(held.values(), np.int64, len(held))
    slots = np.fromiter(held, np.int64, len(held))
    table[slots], values[slots] = keys[taken], np.array(list(pairs.values()), np.int32)[taken]
    return table, values


def _skips(word_keys: np.ndarray, step: int, limit: int) -> np.ndarray:
    """Whether the merge that comes up at ``step`` is skipped in each word."""
    x = word_keys + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x >> np.uint64(32)) < np.uint64(limit)


def merge_word(symbols: list[int], word_key: int, vocabulary: Vocabulary, limit: int) -> list[int]:
    """Merge one word from its agenda: the best merge comes up first, of equals the left one."""
    symbols, after = list(symbols), [*range(1, len(symbols)), -1]
    before = [-1, *range(len(symbols) - 1)]
    agenda: list[tuple[int, int, int, int, int]] = []

    def offer(i: int, j: int) -> None:
        if i >= 0 and j >= 0:
            new = int(vocabulary.merged(np.array([symbols[i]]), np.array([symbols[j]]))[0])
            if new >= 0:
                heapq.heappush(agenda, (int(vocabulary.order[new]), i, symbols[i], symbols[j], new))

    for i in range(len(symbols) - 1):
        offer(i, i + 1)
    step, key = 0, np.array([word_key], np.uint64)
    while agenda:
        _, i, left, right, new = heapq.heappop(agenda)
        j = after[i]
        if symbols[i] != left or j < 0 or symbols[j] != right:
            continue
        step += 1
        if limit and _skips(key, step - 1, limit)[0]:
            continue
        symbols[i], symbols[j], after[i] = new, -1, after[j]
        if after[j] >= 0:
            before[after[j]] = i
        offer(before[i], i)
        offer(i, after[i])
    return [s for s in symbols if s >= 0]


def _merge_side_by_side(symbols: np.ndarray, keys: np.ndarray, vocabulary: Vocabulary, limit: int) -> np.ndarray:
    """``merge_word`` for many words of one length: a column each; -1 follows their last piece."""
    length, symbols, out = len(symbols), symbols.copy(), np.empty_like(symbols)
    at, columns = np.arange(symbols.shape[1]), np.arange(symbols.shape[1])

    def ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        new = vocabulary.merged(left, right)
        return np.where((new >= 0) & (left >= 0) & (right >= 0), vocabulary.order[new], _NEVER)

    rank = np.stack([ranks(symbols[i], symbols[i + 1]) for i in range(length - 1)])
    step = 0
    while True:
        best = rank.argmin(0)
        live = rank[best, at] != _NEVER
        if not live.all():
            out[:, columns[~live]] = symbols[:, ~live]
            symbols, rank, keys, columns, best = (
                symbols[:, live], rank[:, live], keys[live], columns[live], best[live])
            at = np.arange(len(columns))
        if not len(columns):
            return out
        skipped = _skips(keys, step, limit) if limit else np.zeros(len(keys), bool)
        step += 1
        rank[best[skipped], at[skipped]] = _NEVER
        who, where = at[~skipped], best[~skipped]
        if not len(who):
            continue
        symbols[where, who] = vocabulary.merged(symbols[where, who], symbols[where + 1, who])
        spot = np.where(skipped, length, best)
        for i in range(1, length - 1):  # what follows the merged pair moves up
            moved = i > spot
            symbols[i] = np.where(moved, symbols[i + 1], symbols[i])
            if i < length - 2:
                rank[i] = np.where(moved, rank[i + 1], rank[i])
        symbols[-1, who] = -1
        rank[-1, who] = _NEVER
        rank[where, who] = ranks(symbols[where, who], symbols[where + 1, who])
        where, who = where[where > 0], who[where > 0]
        rank[where - 1, who] = ranks(symbols[where - 1, who], symbols[where, who])


def _encode_chars(chars: np.ndarray, bounds: np.ndarray, keys: np.ndarray, vocabulary: Vocabulary,
                  limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the characters of several texts, and how many each text got.

    Text i is chars[bounds[i]:bounds[i + 1]]; its key and a word's place in it
    decide which of the word's merges are skipped.
    """
    ids = vocabulary.char_ids[chars]
    spelled, space = ids < 0, chars == 0x20
    starts = spelled.copy()
    starts[1:] |= spelled[:-1] | (space[1:] & ~space[:-1])
    starts[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(starts)
    lengths = np.diff(np.append(starts, len(chars)))
    text = np.searchsorted(bounds, starts, "right") - 1
    word_keys = keys[text] + (starts - bounds[text]).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    for length in np.unique(lengths[lengths > 1]):
        own = lengths == length
        first = starts[own]
        if length > _SHORT:
            for start, key in zip(first, word_keys[own]):
                word = merge_word(ids[start:start + length].tolist(), int(key), vocabulary, limit)
                ids[start:start + length] = word + [-1] * (length - len(word))
        else:
            at = first + np.arange(length)[:, None]
            ids[at] = _merge_side_by_side(ids[at], word_keys[own], vocabulary, limit)
    # Characters outside the vocabulary are spelled by their UTF-8 bytes.
    width = (ids >= 0).astype(np.int64)
    width[spelled] = 1 + (chars[spelled] > 0x7F) + (chars[spelled] > 0x7FF) + (chars[spelled] > 0xFFFF)
    ends = np.cumsum(width)
    out = np.repeat(ids, width)
    if spelled.any():
        letters = np.frombuffer("".join(map(chr, chars[spelled])).encode(), np.uint8)
        out[out < 0] = vocabulary.byte_ids[letters]
    return out, np.diff(np.append(0, ends)[bounds])


def _spelled(ids: np.ndarray, bounds: np.ndarray, spelling: list[bytes]) -> Iterator[bytes]:
    """The UTF-8 text of each stretch of ids, without the space that every encoding starts with."""
    for start, end in zip(bounds[:-1], bounds[1:]):
        yield b"".join(map(spelling.__getitem__, ids[start:end].tolist()))[1:]


def encode_pieces(docs: DataFrame, model_file: str | None = None, dropout: float = 0.1, seed: int = 0,
                  id_col: str = "doc_id", text_col: str = "text", pieces_col: str = "pieces",
                  lossless_col: str | None = None) -> DataFrame:
    """Add the subword ids of every text, segmented anew for each ``seed``.

    Within a word, merges come up best first and each is skipped with probability
    ``dropout``, decided by a hash of the seed, the document's id, the word's place
    and the merge's turn: reruns agree, and another seed gives other segmentations
    of the same text. A dropout of 0 gives the model's usual encoding.

    Returns the rows and columns of ``docs`` with ``pieces_col``, an array of ids.
    An empty text has no ids, a null text a null array. ``lossless_col`` names a
    further column, if wanted, which says whether the ids were decoded again and
    gave the text (null for a null text). ``model_file`` is a local
    file of the driver and defaults to piece_bpe_32k.model in TOKENIZER_DIR.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    shared = docs.sparkSession.sparkContext.broadcast(tuple(_load(model_file)))
    limit = int(dropout * 2**32)

    def encode(column: pa.Array, keys: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
        found, counts, read = [np.zeros(0, np.int32)], np.zeros(len(column), np.int64), np.zeros(len(column), np.int64)
        for block in text_blocks(column, 1 << 20):
            begins = (block.data & 0xC0) != 0x80
            bounds = np.append(0, np.cumsum(begins))[block.bounds]
            chars = np.frombuffer(block.data.tobytes().decode().encode("utf-32-le"), np.uint32)
            # The encoding starts each text with a space.
            opened = (read[block.rows] == 0) & (np.diff(bounds) > 0)
            opened[1:] &= block.rows[1:] != block.rows[:-1]
            chars = np.insert(chars, bounds[:-1][opened], 0x20)
            bounds = bounds + np.append(0, np.cumsum(opened))
            base = keys[block.rows] + read[block.rows].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
            ids, n = _encode_chars(chars, bounds, base, vocabulary, limit)
            found.append(ids)
            np.add.at(counts, block.rows, n)
            np.add.at(read, block.rows, np.diff(bounds))
        return np.concatenate(found), np.append(0, np.cumsum(counts)).astype(np.int32)

    @F.arrow_udf("pieces array<int>, lossless boolean")
    def pieces(text: pa.Array, key: pa.Array) -> pa.Array:
        vocabulary = Vocabulary(*shared.value)
        ids, bounds = encode(text, key.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64), vocabulary)
        same = [None] * len(text)
        if lossless_col:
            same = [t.as_buffer().to_pybytes() == back if len(back) else not t.as_py()
                    for t, back in zip(text, _spelled(ids, bounds, vocabulary.spelling))]
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids)), pa.array(same, pa.bool_())],
            ["pieces", "lossless"])

    found = F.when(F.col(text_col).isNotNull(),
                   pieces(F.coalesce(F.col(text_col), F.lit("")), F.xxhash64(F.lit(seed), F.col(id_col))))
    rows = docs.select("*", found.alias("_found"))
    added = {pieces_col: F.col("_found.pieces")} | ({lossless_col: F.col("_found.lossless")} if lossless_col else {})
    return rows.withColumns(added).drop("_found")


def decode_pieces(rows: DataFrame, model_file: str | None = None, pieces_col: str = "pieces",
                  text_col: str = "text") -> DataFrame:
    """Add the text that the ids in ``pieces_col`` stand for; null for null arrays."""
    spelling = rows.sparkSession.sparkContext.broadcast(_load(model_file).spelling)

    @F.arrow_udf("string")
    def spell(pieces: pa.Array) -> pa.Array:
        texts = [text.decode(errors="replace") for text in
                 _spelled(pieces.values.to_numpy(), pieces.offsets.to_numpy(), spelling.value)]
        return pa.array(texts, pa.string())

    found = spell(F.coalesce(F.col(pieces_col), F.array().cast("array<int>")))
    return rows.withColumn(text_col, F.when(F.col(pieces_col).isNotNull(), found))
