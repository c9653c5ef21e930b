"""Score documents with an n-gram language model, represented as a weighted backoff automaton.

The model uses interpolated absolute discounting over add-one unigrams, and keeps every n-gram in
the training documents. It grows with the corpus, so it is never loaded onto a single machine.
Each document shard fetches the global counts of its own n-grams and builds only the part of the
automaton reachable from its texts:

* a state for each history seen in training, and a root state for the empty history;
* an arc for each observed n-gram, weighted by its smoothed log-probability;
* a failure arc from each history to the next shorter one, with its backoff weight.

A single left-to-right pass then tracks the state and sums the weights. See Allauzen, Mohri
and Roark, "Generalized Algorithms for Constructing Statistical Language Models" (ACL 2003).
N-grams are compared by 64-bit hash.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from fieldgrade.cluster import checkpoint
from fieldgrade.llm.arrays import run_start_mask, row_sums, mix64, sort_hashes
from fieldgrade.llm.documents import ROW_KEY, Documents
from fieldgrade.llm.scratch import ScratchDir
from fieldgrade.llm.tally import SHARD_BYTES, KeyCounts, Shards, decode_totals
from fieldgrade.llm.words import Words

_START, _END = mix64(np.array([1, 2], np.uint64))
_ROOT = 0
_LANE_TOKENS = 128

_SCORES_SCHEMA = "_id bigint, _print bigint, n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class _Smoothing:
    order: int
    discount: float
    unigram_mass: int


def score_with_ngrams(
    docs: DataFrame,
    training: Column,
    order: int = 3,
    discount: float = 0.75,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Train an n-gram model on the rows where ``training`` is true, and score all rows with it.

    Text is tokenized into words, with A-Z lowercased, plus an end token. Adds ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability under
    add-one unigrams), ``score`` (log10 probability under the model) and ``perplexity``.

    Null or empty text has only the end token. A null ``training`` value is treated as false, and
    all scores are 0 if there is no training data. Duplicate rows each count toward training and
    get the same score. See :mod:`fieldgrade.llm.documents` for the handling of null ids, long
    texts, column name collisions and empty tables. ``shard_bytes`` controls task size and does
    not affect the result.
    """
    if order < 2 or not 0 < discount <= 1:
        raise ValueError("order must be at least 2, and discount above 0 and at most 1")
    documents = Documents(docs, training=coalesce(training, lit(False)))
    with ScratchDir(docs.sparkSession) as scratch:
        shards = Shards(documents.texts, scratch, shard_bytes)
        counts = {}
        for n in range(order, 0, -1):
            ngram_counts = shards.tally(partial(_count_ngrams, n), counts.get(n + 1))
            counts[n] = scratch.table(ngram_counts.withColumn("n", lit(n)))
        # The start token is counted as a unigram, and takes the unknown word's vocabulary slot.
        total_unigrams, vocab_size = (
            counts[1].agg(F.sum("sent"), F.sum("owned")).first()
        )
        train_tokens = (total_unigrams or 0) - documents.texts.where("training").count()
        smoothing = _Smoothing(order, discount, train_tokens + (vocab_size or 1))
        all_counts = reduce(DataFrame.unionByName, counts.values())
        scores = shards.apply(
            lambda rows, global_counts: _score_shard(rows, global_counts, smoothing),
            all_counts,
            _SCORES_SCHEMA,
        )
        scores = checkpoint(scores)

    return documents.result(
        documents.rows.join(scores.dropDuplicates(ROW_KEY), ROW_KEY),
        "n_tokens",
        "n_known",
        train_tokens=lit(train_tokens).cast("bigint"),
        base_score=col("base_score"),
        score=col("score"),
        perplexity=F.pow(10, -col("score") / col("n_tokens")),
    )


class _TokenStream:
    """A shard's token hashes in one flat array, with start and end tokens around each text."""

    def __init__(self, rows: pa.Table) -> None:
        words = Words(pc.ascii_lower(rows["text"]))
        self.bounds = words.bounds + 2 * np.arange(len(words.bounds))
        boundary_tokens = np.tile([_START, _END], len(rows))
        self.tokens = np.insert(
            words.hashes(), np.repeat(words.bounds, 2)[1:-1], boundary_tokens
        )
        self.is_start = self.tokens == _START


class _Ngrams:
    """The distinct n-grams of a token stream, truncated at the start of each text.

    ``keys`` holds their sorted hashes, ``at`` maps each stream position to the n-gram ending
    there, and ``position`` maps each n-gram to one position where it ends.
    """

    def __init__(self, stream: _TokenStream, n: int) -> None:
        hashes = stream.tokens
        for _ in range(n - 1):
            hashes = np.where(
                stream.is_start, _START, mix64(np.roll(hashes, 1)) + stream.tokens
            )
        sort_idx, hashes = sort_hashes(hashes)
        is_first = run_start_mask(hashes)
        first_idx = np.flatnonzero(is_first)
        self.keys = hashes[first_idx]
        self.position = sort_idx[first_idx]
        self.at = np.empty(len(hashes), np.int32)
        self.at[sort_idx] = np.cumsum(is_first, dtype=np.int32) - 1


def _count_ngrams(
    n: int, rows: pa.Table, higher_order_counts: pa.Table | None = None
) -> KeyCounts:
    """Count a shard's n-grams and the distinct tokens that follow each one.

    Only the shard that owns an (n+1)-gram counts its continuation, to avoid double counting.
    """
    stream = _TokenStream(rows)
    ngrams = _Ngrams(stream, n)
    is_training = np.repeat(rows["training"].to_numpy(), np.diff(stream.bounds))
    ids_to_count = [ngrams.at[is_training]]
    if higher_order_counts is not None:
        higher_order = _Ngrams(stream, n + 1)
        ends = higher_order.position[
            decode_totals(higher_order_counts, len(higher_order.keys))[1]
        ]
        ids_to_count.append(ngrams.at[ends[~stream.is_start[ends]] - 1])
    return ngrams.keys, np.stack(
        [np.bincount(ids, minlength=len(ngrams.keys)) for ids in ids_to_count], 1
    )


def _score_shard(
    rows: pa.Table, global_counts: pa.Table, smoothing: _Smoothing
) -> pa.Table:
    stream = _TokenStream(rows)
    automaton = _Automaton(stream, global_counts, smoothing)
    counts = automaton.word_counts[automaton.symbols]
    is_scored = ~stream.is_start
    unigram_log_probs = np.log10((counts + 1) / smoothing.unigram_mass) * is_scored
    return pa.table(
        {
            **{name: rows[name] for name in ROW_KEY},
            "n_tokens": np.diff(stream.bounds) - 1,
            "n_known": row_sums((counts > 0) & is_scored, stream.bounds).astype(
                np.int64
            ),
            "base_score": row_sums(unigram_log_probs, stream.bounds),
            "score": row_sums(automaton.traverse() * is_scored, stream.bounds),
        }
    )


class _Automaton:
    """A backoff automaton limited to the states and arcs reachable from a stream's ``symbols``.

    The root has an arc for every symbol. Unknown words loop back to the root, and the start
    token leads to the start state with zero weight.
    """

    def __init__(
        self, stream: _TokenStream, global_counts: pa.Table, smoothing: _Smoothing
    ) -> None:
        def get_ngram_counts(n: int) -> tuple[_Ngrams, np.ndarray]:
            ngrams = _Ngrams(stream, n)
            return (
                ngrams,
                decode_totals(
                    global_counts.filter(pc.equal(global_counts["n"], n)),
                    len(ngrams.keys),
                )[0],
            )

        ngrams, counts = get_ngram_counts(1)
        self.symbols = ngrams.at
        self.word_counts = counts[:, 0]
        self._alphabet = len(ngrams.keys)
        self._memory = smoothing.order - 1

        probability = (counts[:, 0] + 1) / smoothing.unigram_mass
        probability[ngrams.at[0]] = 1.0
        state = 1 + np.arange(len(counts))
        backoff_state = np.full(len(counts), _ROOT)
        labels = [np.arange(len(counts))]
        weights = [np.log10(probability)]
        targets = [np.where(counts[:, 0] > 0, state, _ROOT).astype(np.int32)]
        failure_targets = [[_ROOT]]
        backoff_weights = [[0.0]]

        for n in range(2, smoothing.order + 1):
            history_counts = np.maximum(counts[:, 0], 1)
            n_continuations = counts[:, 1]
            backoff = np.where(
                n_continuations > 0,
                smoothing.discount * n_continuations / history_counts,
                1.0,
            )
            failure_targets.append(backoff_state)
            backoff_weights.append(np.log10(backoff))
            targets[0][self.symbols[0]] = state[ngrams.at[0]]

            lower_order_ids = ngrams.at
            ngrams, counts = get_ngram_counts(n)
            history = lower_order_ids[ngrams.position - 1]
            suffix = lower_order_ids[ngrams.position]
            discounted_prob = (counts[:, 0] - smoothing.discount) / history_counts[
                history
            ]
            probability = discounted_prob + backoff[history] * probability[suffix]
            seen = np.flatnonzero((counts[:, 0] > 0) & (ngrams.keys != _START))
            labels.append(
                self._label(state[history[seen]], self.symbols[ngrams.position[seen]])
            )
            weights.append(np.log10(probability[seen]))
            state, backoff_state = state[-1] + 1 + np.arange(len(counts)), state[suffix]
            targets.append(
                (state if n < smoothing.order else backoff_state)[seen].astype(np.int32)
            )

        self._arcs = _HashIndex(np.concatenate(labels))
        self._targets = np.concatenate(targets)
        self._weights = np.concatenate(weights)
        self._failures = np.concatenate(failure_targets)
        self._backoffs = np.concatenate(backoff_weights)

    def traverse(self) -> np.ndarray:
        """Return the log10 probability of each symbol given the preceding symbols.

        The stream is split into lanes that are processed in lockstep. A state depends only on the
        last ``order - 1`` symbols, so each lane recovers its initial state by starting that many
        symbols early.
        """
        lane_starts = np.arange(0, len(self.symbols), _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT)
        step_weights = [
            self._step(states, self.symbols.take(lane_starts + step, mode="clip"))
            for step in range(-self._memory, _LANE_TOKENS)
        ]
        return np.stack(step_weights[self._memory :], 1).ravel()[: len(self.symbols)]

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance ``states`` in place by one symbol and return the accumulated weights.

        Each state follows failure arcs until it finds an arc for its symbol.
        """
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arc = self._arcs.find(self._label(states[pending], symbols[pending]))
            matched, arc, pending = pending[arc >= 0], arc[arc >= 0], pending[arc < 0]
            weights[matched] += self._weights[arc]
            states[matched] = self._targets[arc]
            weights[pending] += self._backoffs[states[pending]]
            states[pending] = self._failures[states[pending]]
        return weights

    def _label(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return states * self._alphabet + symbols


class _HashIndex:
    """A vectorized hash table with linear probing that maps distinct labels to their indices."""

    def __init__(self, labels: np.ndarray) -> None:
        self._labels = labels
        self._mask = 2 ** (2 * len(labels)).bit_length() - 1
        self._places = np.full(self._mask + 1, -1, np.int32)
        pending = np.arange(len(labels), dtype=np.int32)
        slot = self._first_slot(labels)
        while len(pending):
            stored_idx = self._places[slot]
            self._places[slot] = np.where(stored_idx < 0, pending, stored_idx)
            collisions = np.flatnonzero(self._places[slot] != pending)
            pending = pending[collisions]
            slot = slot[collisions] + 1 & self._mask

    def find(self, labels: np.ndarray) -> np.ndarray:
        """Return the index of each label, or -1 if it is not found."""
        indices = np.empty(len(labels), np.int64)
        pending = np.arange(len(labels))
        slot = self._first_slot(labels)
        while len(pending):
            indices[pending] = stored_idx = self._places[slot]
            collisions = np.flatnonzero(
                (stored_idx >= 0) & (self._labels[stored_idx] != labels[pending])
            )
            pending = pending[collisions]
            slot = slot[collisions] + 1 & self._mask
        return indices

    def _first_slot(self, labels: np.ndarray) -> np.ndarray:
        return mix64(labels.view(np.uint64)).view(np.int64) & self._mask
