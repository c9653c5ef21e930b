"""Token counting for a unigram model, without materializing the tokens.

A unigram tokenizer splits a pre-token into its most probable pieces using a Viterbi forward pass,
in which the best score of a prefix depends only on that prefix. Each task therefore inserts its
distinct pre-tokens into a trie and computes the forward score and token count once per node:
"walked" and "walking" share the work for "walk". A pre-token's count is that of its terminal node.
No shuffle is required.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from fieldgrade.llm.arrays import row_sums, slice_batches
from fieldgrade.llm.documents import Documents
from fieldgrade.llm.words import WordCache, Words

WORD_START = "▁"

_COUNTS_SCHEMA = "n_words bigint, n_tokens bigint, log_probability double"
_UNKNOWN_PENALTY = 10.0
_TRIE_NODES = 600_000
_CODE_POINT_BITS = 21


@dataclass(frozen=True)
class UnigramModel:
    """A vocabulary of pieces and their natural log-probabilities.

    An out-of-vocabulary character scores lower than every piece. It counts as one token, or as
    one token per UTF-8 byte if ``byte_fallback`` is set.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramModel:
        """Load a SentencePiece vocabulary.

        BPE models store ranks, not probabilities, so their pieces are scored using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in reserved_checks)
        ]
        scores = np.array([model.get_score(piece_id) for piece_id in normal_ids])
        if np.array_equal(scores, np.round(scores)):
            zipf_weights = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        pieces = map(model.id_to_piece, normal_ids)
        return cls(dict(zip(pieces, scores.tolist())), any(map(model.is_byte, ids)))

    @property
    def unknown_score(self) -> float:
        return min(self.scores.values(), default=0.0) - _UNKNOWN_PENALTY


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``n_words``, ``n_tokens``, and the ``log_probability`` of the best segmentation.

    Pre-tokens are split on ASCII whitespace and prefixed with the word-start marker. Ties between
    segmentations are broken by the shortest last piece. Null and empty texts yield zeros, and words
    are never truncated. Rows are counted independently, regardless of id. See
    :mod:`fieldgrade.llm.documents` for the handling of column name conflicts and empty tables.
    """

    @arrow_udf(_COUNTS_SCHEMA)
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_terminals = WordCache(ForwardTrie(model).terminals)
        for texts in slice_batches(batches):
            distinct_words, word_indices = (words := Words(texts)).encoded()
            token_counts, scores = (
                row_sums(field.to_numpy()[word_indices], words.bounds)
                for field in cached_terminals(distinct_words).flatten()
            )
            yield pa.StructArray.from_arrays(
                [np.diff(words.bounds), token_counts.astype(np.int64), scores],
                ["n_words", "n_tokens", "log_probability"],
            )

    documents = Documents(docs)
    counts_df = documents.rows.withColumn("counts", count_tokens_udf("text")).select(
        "*", "counts.*"
    )
    return documents.result(counts_df, "n_words", "n_tokens", "log_probability")


class ForwardTrie:
    """A trie of pre-tokens in which each node stores its prefix's forward score and token count.

    The trie is cleared when it exceeds its size limit, which costs time but never affects results.
    """

    def __init__(self, model: UnigramModel) -> None:
        self._byte_fallback = model.byte_fallback
        self._unknown_score = model.unknown_score
        # Index every suffix of each piece so the backward scan can stop once no piece can match.
        self._endings = {
            p[start:]: -math.inf for p in model.scores for start in range(1, len(p))
        }
        self._endings.update(model.scores)
        self._clear()

    def __len__(self) -> int:
        return len(self._children)

    def terminals(self, words: pa.Array) -> pa.Array:
        """Insert the words and return the token count and score at each word's terminal node."""
        if len(self) > _TRIE_NODES:
            self._clear()
        nodes = [
            self._insert(WORD_START + word)
            for word in words.to_numpy(zero_copy_only=False)
        ]
        counts = pa.array([self._counts[node] for node in nodes], pa.int64())
        scores = pa.array([self._scores[node] for node in nodes], pa.float64())
        return pa.StructArray.from_arrays([counts, scores], ["count", "score"])

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._scores, self._counts = array("d", [0.0]), array("q", [0])

    def _insert(self, word: str) -> int:
        children, node, path = self._children, 0, []
        for character in word:
            path.append(node)
            edge = node << _CODE_POINT_BITS | ord(character)
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._new_node(word, path)
        return node

    def _new_node(self, word: str, path: list[int]) -> int:
        """Create the node for ``word[:len(path)]``, scoring it from its ancestor nodes."""
        suffix_scores = self._endings
        scores = self._scores
        end = len(path)
        predecessor, n_tokens = path[-1], 1
        piece_score = suffix_scores.get(word[end - 1], -math.inf)
        if piece_score == -math.inf:
            piece_score = self._unknown_score
            n_tokens = len(word[end - 1].encode()) if self._byte_fallback else 1
        best_score = scores[predecessor] + piece_score
        for start in range(end - 2, -1, -1):
            piece_score = suffix_scores.get(word[start:end])
            if piece_score is None:
                break
            if (score := scores[path[start]] + piece_score) > best_score:
                best_score = score
                predecessor = path[start]
                n_tokens = 1
        scores.append(best_score)
        self._counts.append(self._counts[predecessor] + n_tokens)
        return len(scores) - 1
