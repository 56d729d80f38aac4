"""Token counts under a unigram model, by dynamic programming shared along a trie.

The best segmentation of a pre-token's prefix doesn't depend on what follows,
so its score is computed once for all pre-tokens that share the prefix. The
distinct new pre-tokens of a part are put in a trie level by level, the nodes
of a level are scored together, and the token count where a pre-token ends is
kept for the texts. A pre-token is a word with the mark of a word start before it.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from linkweave.llm import tables
from linkweave.llm.text_arrays import TextPart, mixed, with_text_results

WORD_START = "▁"
#: Counts of distinct words that a Python worker keeps between batches.
KEPT_WORDS = 500_000
#: Longer words are scored one by one, as few share a path of that depth.
TRIE_DEPTH = 64
_STEP = np.array([0x9E3779B97F4A7C15], np.uint64)


@dataclass
class UnigramPieces:
    """Log-probability of each piece, and of one byte of a character that no piece holds.

    Scores are whole multiples of 2**-20, so sums are exact and ties are real.
    """

    scores: dict[str, float]
    byte_score: float
    longest: int

    @cached_property
    def by_hash(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted hashes of the pieces, their scores, and a table of hash prefixes in use."""
        hashes = np.concatenate([_hash(piece) for piece in self.scores] or [np.zeros(1, np.uint64)])
        order = np.argsort(hashes)
        used = np.zeros(1 << 20, bool)
        used[hashes >> np.uint64(44)] = True
        return hashes[order], np.array(list(self.scores.values()) or [-math.inf])[order], used


def _hash(piece: str) -> np.ndarray:
    total = np.zeros(1, np.uint64)
    for c in piece:
        total = total * _STEP + mixed(np.array([ord(c) + 1], np.uint64))
    return total


def _exact(score: float) -> float:
    return round(score * 2**20) / 2**20


def pieces_from_ranks(ranked: list[str]) -> UnigramPieces:
    """Unigram scores of pieces given from most to least frequent, by Zipf's law."""
    total = math.log(sum(1 / (k + 1) for k in range(len(ranked))))
    scores = {piece: _exact(-math.log(k + 1) - total) for k, piece in enumerate(ranked)}
    return UnigramPieces(scores, _exact(min(scores.values(), default=0.0) - 10),
                         max(map(len, ranked), default=1))


def read_pieces(model_file: str) -> UnigramPieces:
    """Pieces of a SentencePiece model, best score first; control and byte pieces left out."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size())
           if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    ids.sort(key=lambda i: (-model.get_score(i), i))
    return pieces_from_ranks([model.id_to_piece(i) for i in ids])


def count_word(word: str, pieces: UnigramPieces) -> int:
    """Tokens in the best segmentation of one word.

    Of segmentations with equal scores the one of fewest tokens counts. A
    character that is no piece costs one token for each of its bytes.
    """
    path = [(0.0, 0)]  # of every prefix: the score, and the tokens below 0 so that max() prefers few
    for end in range(1, len(word) + 1):
        found = [(path[start][0] + pieces.scores[word[start:end]], path[start][1] - 1)
                 for start in range(max(0, end - pieces.longest), end) if word[start:end] in pieces.scores]
        if word[end - 1] not in pieces.scores:
            n_bytes = len(word[end - 1].encode())
            found.append((path[-1][0] + n_bytes * pieces.byte_score, path[-1][1] - n_bytes))
        path.append(max(found))
    return -path[-1][1]


def count_words(words: list[str], pieces: UnigramPieces) -> np.ndarray:
    """:func:`count_word` of each of the sorted distinct ``words``, along one trie.

    As the words are sorted, those that share a prefix are neighbours, and a
    new node begins where the node above or the character differs.
    """
    hashes, scores, used = pieces.by_hash
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths) - lengths
    counts = np.zeros(len(words), np.int64)
    word, node = np.arange(len(words)), np.zeros(len(words), np.int64)
    levels = [(np.zeros(1, np.int64), np.zeros(1, np.uint64), np.zeros(1), np.zeros(1, np.int64))]
    for depth in range(1, int(lengths.max(initial=0)) + 1):
        reach = lengths[word] >= depth
        word, node = word[reach], node[reach]
        chars = codes[starts[word] + depth - 1]
        new = np.ones(len(word), bool)
        new[1:] = (node[1:] != node[:-1]) | (chars[1:] != chars[:-1])
        parent, char = node[new], chars[new]
        node = np.cumsum(new) - 1
        total = levels[-1][1][parent] * _STEP + mixed(char.astype(np.uint64) + np.uint64(1))
        best, tokens = np.full(len(parent), -math.inf), np.zeros(len(parent), np.int64)
        above, factor = parent, _STEP
        for length in range(1, min(depth, pieces.longest) + 1):
            up = levels[-length]
            piece = total - up[1][above] * factor
            at = np.flatnonzero(used[piece >> np.uint64(44)])
            place = np.minimum(np.searchsorted(hashes, piece[at]), len(hashes) - 1)
            hit = hashes[place] == piece[at]
            at, place = at[hit], place[hit]
            score, n = up[2][above[at]] + scores[place], up[3][above[at]] + 1
            better = (score > best[at]) | ((score == best[at]) & (n < tokens[at]))
            best[at[better]], tokens[at[better]] = score[better], n[better]
            if length == 1:
                lone = np.ones(len(parent), bool)
                lone[at] = False
                n_bytes = 1 + (char >= 0x80).astype(np.int64) + (char >= 0x800) + (char >= 0x10000)
                best[lone] = (up[2][above] + n_bytes * pieces.byte_score)[lone]
                tokens[lone] = (up[3][above] + n_bytes)[lone]
            above, factor = up[0][above], factor * _STEP
        levels = [*levels[-pieces.longest:], (parent, total, best, tokens)]
        ends = lengths[word] == depth
        counts[word[ends]] = tokens[node[ends]]
    return counts


#: What a Python worker keeps for one count: the tokens of words.
_known: dict[str, dict[bytes, int]] = {}


def count_tokens(docs: DataFrame, pieces: UnigramPieces, text: str = "text") -> DataFrame:
    """Append ``n_tokens``, the tokens of all words of a text, to ``docs``.

    Words are runs of characters other than ASCII white space; null, empty
    and blank texts have 0 tokens. An input column ``n_tokens`` is replaced.
    """
    _ = pieces.by_hash  # made once, here, and sent along
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    name = uuid4().hex

    def compute(part: TextPart) -> list:
        if name not in _known:
            _known.clear()
        counts = _known.setdefault(name, {})
        texts = [t.split() for t in part.texts()]
        new = set().union(*texts) - counts.keys()
        if len(counts) + len(new) > KEPT_WORDS:
            counts.clear()
            new = set().union(*texts)
        words = sorted((WORD_START + w.decode("utf-8", "replace"), w) for w in new)
        short = [w for w in words if len(w[0]) <= TRIE_DEPTH]
        counts.update(zip([w for _, w in short], count_words([w for w, _ in short], shared.value).tolist()))
        counts.update((w, count_word(text, shared.value)) for text, w in words if len(text) > TRIE_DEPTH)
        return [[sum(map(counts.__getitem__, words)) for words in texts]]

    return with_text_results(docs, text, [T.StructField("n_tokens", T.LongType())], compute)


def document_token_counts(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Token count of every document; the vocabulary defaults to that in ``TOKENIZER_DIR``."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(tables.documents(spark, folder, "doc_id", "text"), read_pieces(model_file))
