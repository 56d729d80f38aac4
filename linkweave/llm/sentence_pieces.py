"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

A text is cut where no merge can reach across: before the mark that stands for
a space, and around line ends. In each unit neighbouring symbols are merged in
the order of the vocabulary from an agenda. With dropout, each merge taken from
the agenda is skipped with the given chance. The draws of a unit come from its
row's key and its place in the text, so every occurrence of a word is cut anew,
and a seed gives the same result each time; all of them decode to the text.
Characters without a piece are written as byte pieces. The agendas of many units
are processed together, one merge of each at a time. Each distinct unit of a part
is cut once without dropout, which also tells how many merges it takes; only
occurrences that skip one of these are cut again. Nothing is kept between parts.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkweave.llm import tables
from linkweave.llm.expressions import new_name
from linkweave.llm.text_arrays import TextPart, mixed, with_text_results

SPACE = "▁"
UNIT = re.compile("[\n▁]| +[^ \n▁]*|[^ \n▁]+")
#: Longer units have an agenda of their own. One of n characters takes at most
#: 3 * (n - 1) merges from its agenda, so the draws of a short one fit in 64 bits.
SHORT_UNIT = 22
#: Units cut together under keys of their own.
VARIED_AT_ONCE = 1 << 16
#: Binary digits to which the rate of dropout is kept.
RATE_BITS = 24
_NONE = np.int32(2**31 - 1)
_FIRST_BITS = [2**k - 1 for k in range(65)]


@dataclass
class Vocabulary:
    """``ids`` of text pieces, ``order`` of merges (lowest first, distinct), and the UTF-8 of each id.

    ``byte_ids`` are the 256 byte pieces; pieces of control have no UTF-8.
    """

    ids: dict[str, int]
    order: dict[str, int]
    byte_ids: list[int]
    utf8: list[bytes]

    def symbol(self, text: str) -> int | None:
        """Id of a piece, or a number above all ids for a character that is none."""
        return self.ids.get(text, len(self.utf8) + ord(text) if len(text) == 1 else None)

    @cached_property
    def merges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted pairs of symbols that form a piece, the order of each, and pieces by order."""
        found = {}
        for piece, order in self.order.items():
            for k in range(1, len(piece)):
                left, right = self.symbol(piece[:k]), self.symbol(piece[k:])
                if left is not None and right is not None:
                    found[left << 32 | right] = order
        pairs = np.array(sorted(found), np.int64)
        by_order = np.zeros(max(self.order.values(), default=0) + 1, np.int32)
        by_order[list(self.order.values())] = [self.ids[x] for x in self.order]
        return pairs, np.array([found[x] for x in pairs.tolist()], np.int32), by_order


def read_vocabulary(model_file: str) -> Vocabulary:
    """Vocabulary of a SentencePiece model of the merge type with byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids, scores, byte_ids, utf8 = {}, {}, [0] * 256, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            value = int(piece[3:5], 16)
            byte_ids[value] = i
            utf8.append(bytes([value]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            utf8.append(b"")
        else:
            ids[piece], scores[piece] = i, model.get_score(i)
            utf8.append(piece.replace(SPACE, " ").encode())
    order = {x: k for k, x in enumerate(sorted(ids, key=lambda x: (-scores[x], ids[x])))}
    return Vocabulary(ids, order, byte_ids, utf8)


def _draws(keys: np.ndarray, dropout: float) -> np.ndarray:
    """64 independent draws for each key: bit k tells whether the merge taken as number k is skipped."""
    rate = round(dropout * 2**RATE_BITS)
    drawn = np.full(len(keys), 2**64 - 1 if rate >> RATE_BITS else 0, np.uint64)
    for k in range(0 if rate >> RATE_BITS else RATE_BITS):
        even = mixed(keys + np.uint64((k + 1) * 0x9E3779B97F4A7C15 % 2**64))
        drawn = drawn | even if rate >> k & 1 else drawn & even
    return drawn


def segment(unit: str, vocabulary: Vocabulary, key: int = 0, dropout: float = 0.0) -> list[int]:
    """Symbols of one unit; ``key`` decides which merges are skipped."""
    order = vocabulary.order
    symbols: list[str | None] = list(unit)
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    agenda = [(order[unit[i:i + 2]], i, unit[i:i + 2]) for i in range(n - 1) if unit[i:i + 2] in order]
    heapify(agenda)
    taken = dropped = 0
    while agenda:
        _, i, merged = heappop(agenda)
        j = after[i]
        if symbols[i] is None or j >= n or symbols[i] + symbols[j] != merged:
            continue
        if dropout:
            if taken % 64 == 0:
                dropped = int(_draws(np.array([(key + taken) % 2**64], np.uint64), dropout)[0])
            taken += 1
            if dropped >> (taken - 1) % 64 & 1:
                continue
        symbols[i], symbols[j] = merged, None
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (pair := merged + symbols[k]) in order:
                heappush(agenda, (order[pair], i, pair))
        if (h := before[i]) >= 0 and (pair := symbols[h] + merged) in order:
            heappush(agenda, (order[pair], h, pair))
    return [vocabulary.symbol(x) for x in symbols if x is not None]


@dataclass
class Cuts:
    """Segmentations of units: unit k has ``lengths[k]`` piece ids from ``starts[k]`` of ``ids``.

    ``taken`` has a bit set for each merge taken from the unit's agenda.
    """

    taken: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray

    def of(self, units: np.ndarray) -> np.ndarray:
        """Piece ids of ``units``, one after the other."""
        lengths = self.lengths[units]
        ends = np.cumsum(lengths)
        return self.ids[np.repeat(self.starts[units] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def segment_together(units: list[str], vocabulary: Vocabulary, keys: np.ndarray | None = None,
                     dropout: float = 0.0) -> Cuts:
    """:func:`segment` of many non-empty units at once, each under its own key.

    Flat arrays hold the symbols of the units still in work and, for each
    symbol, the order of its merge with the next. A round takes the first merge
    of every unit, and units without one leave. Long units have an agenda of
    their own, and all bits of ``taken``: any of their draws can matter. A unit
    that is a literal space mark becomes byte pieces.
    """
    pairs, orders, by_order = vocabulary.merges
    n_ids = len(vocabulary.utf8)

    def order_of(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left.astype(np.int64) << 32 | right
        place = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
        return np.where(pairs[place] == wanted, orders[place], _NONE)

    keys = np.zeros(len(units), np.uint64) if keys is None else keys
    result = Cuts(np.zeros(len(units), np.uint64), np.zeros(len(units), np.int64), np.zeros(len(units), np.int64),
                  np.zeros(0, np.int32))
    found, n_found = [], 0

    def keep(numbers: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        nonlocal n_found
        result.starts[numbers] = n_found + np.cumsum(lengths) - lengths
        result.lengths[numbers] = lengths
        found.append(ids)
        n_found += len(ids)

    lengths = np.fromiter(map(len, units), np.int64, len(units))
    apart = lengths > (SHORT_UNIT if len(pairs) else 0)
    for i in np.flatnonzero(apart).tolist():
        result.taken[i] = _FIRST_BITS[64]
        symbols = segment(units[i].replace(" ", SPACE), vocabulary, int(keys[i]), dropout)
        ids = piece_ids(symbols, vocabulary)
        keep(np.array([i]), ids, np.array([len(ids)]))
    short = np.flatnonzero(~apart).astype(np.int32)
    codes = np.frombuffer("".join([units[i] for i in short] if apart.any() else units).encode("utf-32-le"), np.uint32)
    distinct, which = np.unique(codes, return_inverse=True)
    symbols = np.array([n_ids + c if chr(c) == SPACE else vocabulary.symbol(SPACE if c == 32 else chr(c))
                        for c in distinct.tolist()], np.int32)[which]
    unit = np.repeat(short, lengths[short])
    dropped = _draws(keys, dropout) if dropout else None
    taken = 0
    order = np.full(len(codes), _NONE)
    inner = np.flatnonzero(unit[1:] == unit[:-1])
    if len(inner):
        order[inner] = order_of(symbols[inner], symbols[inner + 1])
    while len(unit):
        first = np.flatnonzero(np.r_[True, unit[1:] != unit[:-1]])
        sizes = np.diff(np.r_[first, len(unit)])
        lowest = np.minimum.reduceat(order, first)
        done = lowest == _NONE
        if done.any():
            stay = np.repeat(done, sizes)
            ended, numbers, own = symbols[stay], unit[first[done]], sizes[done]
            result.taken[numbers] = _FIRST_BITS[taken]
            keep(numbers, ended, own)
            if ended.max() >= n_ids:
                bounds = np.concatenate([[0], np.cumsum(own)])
                for i in np.flatnonzero(np.maximum.reduceat(ended, bounds[:-1]) >= n_ids).tolist():
                    ids = piece_ids(ended[bounds[i]:bounds[i + 1]].tolist(), vocabulary)
                    keep(numbers[i:i + 1], ids, np.array([len(ids)]))
            stay = ~stay
            unit, symbols, order = unit[stay], symbols[stay], order[stay]
            continue
        at = np.flatnonzero(order == np.repeat(lowest, sizes))
        at = at[np.r_[True, unit[at[1:]] != unit[at[:-1]]]]
        if dropout:
            skip = (dropped[unit[at]] >> np.uint64(taken) & np.uint64(1)).astype(bool)
            order[at[skip]] = _NONE
            at = at[~skip]
        taken += 1
        symbols[at] = by_order[order[at]]
        stay = np.ones(len(unit), bool)
        stay[at + 1] = False
        at -= np.arange(len(at))
        unit, symbols, order = unit[stay], symbols[stay], order[stay]
        for left in (at[at > 0] - 1, at[at < len(unit) - 1]):
            within = unit[left] == unit[left + 1]
            order[left] = _NONE
            order[left[within]] = order_of(symbols[left[within]], symbols[left[within] + 1])
        order[at[at == len(unit) - 1]] = _NONE
    result.ids = np.concatenate([result.ids, *found])
    return result


def piece_ids(symbols: list[int], vocabulary: Vocabulary) -> np.ndarray:
    """Symbols as 32-bit piece ids; characters without a piece become byte pieces."""
    n = len(vocabulary.utf8)
    if max(symbols) >= n:
        symbols = [i for s in symbols
                   for i in ([s] if s < n else [vocabulary.byte_ids[b] for b in chr(s - n).encode()])]
    return np.array(symbols, np.int32)


def encode_texts(texts: list[str], vocabulary: Vocabulary, keys: np.ndarray | None = None,
                 dropout: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts, one after the other, and the bounds of each text's ids.

    With dropout, ``keys`` has a 64-bit key for each text. A space is put before
    a text that isn't empty, and a literal space mark goes as bytes.
    """
    cut = [UNIT.findall(" " + text) if text else [] for text in texts]
    bounds = np.cumsum([0, *map(len, cut)])
    numbers: dict[str, int] = {}
    which = np.array([numbers.setdefault(unit, len(numbers)) for text in cut for unit in text], np.int64)
    distinct = list(numbers)
    plain = segment_together(distinct, vocabulary)
    lengths, varied = plain.lengths[which], np.zeros(0, np.int64)
    if dropout:
        places = np.arange(len(which)) - np.repeat(bounds[:-1], np.diff(bounds))
        own = mixed(np.repeat(mixed(keys), np.diff(bounds)) + places.astype(np.uint64))
        taken = plain.taken[which]
        varied = np.flatnonzero((_draws(own, dropout) & taken != 0) | (taken == np.uint64(_FIRST_BITS[64])))
    pieces = [plain.ids]
    starts, n_ids = plain.starts[which], len(plain.ids)
    for first in range(0, len(varied), VARIED_AT_ONCE):
        some = varied[first:first + VARIED_AT_ONCE]
        cuts = segment_together([distinct[i] for i in which[some].tolist()], vocabulary, own[some], dropout)
        starts[some], lengths[some] = cuts.starts + n_ids, cuts.lengths
        pieces.append(cuts.ids)
        n_ids += len(cuts.ids)
    ids = Cuts(starts, starts, lengths, np.concatenate(pieces)).of(np.arange(len(which)))
    return ids, np.concatenate([[0], np.cumsum(lengths)])[bounds]


def decode_ids(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text of piece ids, without the space that encoding puts before it."""
    return b"".join(map(vocabulary.utf8.__getitem__, ids))[1:].decode("utf-8", "replace")


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", *, dropout: float = 0.1,
           seed: int = 0, row_key: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Append ``token_ids`` (array) and ``n_tokens`` to ``docs``.

    Merges are skipped by the seed, the text, the columns of ``row_key`` and the
    place in the text: words are cut in varied ways within and across rows, and
    only rows that agree in text and ``row_key`` are encoded alike. Null and empty
    texts have no tokens. Columns with these names are replaced.
    """
    _ = vocabulary.merges  # made once, here, and sent along
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    key = new_name(docs, "_row_key")

    def compute(part: TextPart) -> list:
        keys = part.rows.column(part.rows.num_columns - 1).to_numpy().view(np.uint64)
        ids, bounds = encode_texts([x.decode("utf-8", "replace") for x in part.texts()], shared.value, keys, dropout)
        return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)), np.diff(bounds)]

    docs = docs.withColumn(key, F.xxhash64(F.lit(seed), *[f"`{c}`" for c in (*row_key, text)]))
    return with_text_results(docs, text, [T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                                          T.StructField("n_tokens", T.LongType())], compute).drop(key)


def decode(docs: DataFrame, vocabulary: Vocabulary, token_ids: str = "token_ids") -> DataFrame:
    """Append ``decoded``, the text of each row's ids, to ``docs``; null ids give null.

    An input column ``decoded`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [c for c in docs.columns if c.lower() != "decoded"]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField("decoded", T.StringType())])

    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                texts = [None if not ids.is_valid else decode_ids(ids.values.to_numpy().tolist(), shared.value)
                         for ids in rows.column(kept.index(token_ids))]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())],
                                                 [*kept, "decoded"])

    return docs.select(*[f"`{c}`" for c in kept]).mapInArrow(run, schema)


def document_pieces(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document under merge-dropout, and whether they decode to its text.

    The vocabulary defaults to that in ``TOKENIZER_DIR``.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = read_vocabulary(model_file)
    encoded = encode(tables.documents(spark, folder, "doc_id", "text"), vocabulary)
    return decode(encoded, vocabulary).selectExpr(
        "doc_id", "n_tokens", "token_ids", "decoded = coalesce(text, '') AS lossless")
