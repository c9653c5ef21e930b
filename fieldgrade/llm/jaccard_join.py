"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

Shingles are sorted from rare to common. If a set must share ``min_overlap`` of its ``size``
shingles with another set, the first ``level`` shared shingles are among its first
``size - min_overlap + level``. A longer prefix costs more lookups, but requires more matches and
so leaves fewer pairs to verify. Each set's level is chosen by estimated cost, and a pair is
verified if its prefix overlap reaches the lower of the two levels. See Wang, Li and
Feng, "Can We Beat the Prefix Filtering?" (SIGMOD 2012).

Five optimizations reduce the cost without missing any matches:

* Documents with too many unique shingles to match anything are pruned first.
* Documents with identical sets are deduplicated before the join.
* Shingles that occur in exactly the same sets are merged into one weighted *token*.
* Similar sets are grouped into size-bounded *blocks*. Spark joins the blocks on their prefixes,
  and a task compares two blocks and emits one row per set. Document pairs are never materialized.
* In a large cluster of near-duplicates, the sets close to a common *core* of shingles are
  guaranteed to match each other. They are counted rather than compared, which takes linear time.

Shingles are compared by 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fieldgrade.cluster import checkpoint
from fieldgrade.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    to_list_array,
    parent_row_indices,
    sort_hashes,
)
from fieldgrade.llm.documents import ROW_KEY, Documents, as_doc_id
from fieldgrade.llm.scratch import ScratchDir
from fieldgrade.llm.tally import SHARD_BYTES, KeyCounts, Shards, decode_totals
from fieldgrade.llm.words import Words
from fieldgrade.operators.components import connected_components

SETS_PER_BLOCK = 512

_TOKENS_PER_SET = 256
_LOOKUPS_PER_VERIFICATION = 8
_TOKENS_PER_PRODUCT = 2048

_SETS_SCHEMA = (
    "_id bigint, _print bigint, size bigint, commonness double, digest binary, "
    "shingles array<bigint>"
)
_EDGES_SCHEMA = "node bigint, other bigint, links bigint"


def cluster_by_jaccard(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    shard_bytes: int = SHARD_BYTES,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Cluster documents by linking pairs whose Jaccard similarity is at least ``percent``.

    A document's shingle set is its distinct ``width``-word n-grams, with A-Z lowercased; a shorter
    text is a single shingle. Adds ``n_shingles``, ``component_id`` (the smallest id in the
    connected component), ``n_links`` (the number of other rows it matches directly) and
    ``is_representative`` (true for the component's first row, ordered by id and then text hash).

    Null or blank text has an empty set and matches nothing. The threshold is inclusive. Duplicate
    rows match each other and get the same result. A component whose ids are all null has a null
    ``component_id``. See :mod:`fieldgrade.llm.documents` for the handling of long texts, column
    name collisions and empty tables. ``shard_bytes`` and ``block_sets`` control task size and do
    not affect the result.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent between 1 and 100")
    documents = Documents(docs)
    with ScratchDir(docs.sparkSession) as scratch:
        shards = Shards(documents.texts, scratch, shard_bytes)
        frequencies = scratch.table(
            shards.tally(lambda rows: _ShingleSets(rows, width).counted())
        )
        doc_sets = scratch.table(
            shards.apply(
                lambda rows, global_counts: _ShingleSets(rows, width).shared(
                    global_counts, percent
                ),
                frequencies,
                _SETS_SCHEMA,
            )
        )
        sets = scratch.table(_deduplicate_sets(doc_sets))
        postings = sets.select("node", "rank", explode("shingles").alias("shingle"))
        shingles = scratch.table(_shared_shingles(postings))
        tokens = postings.join(shingles, "shingle").groupBy(
            "node", "token", "others", "core"
        )
        prefixed_sets = _with_prefixes(
            tokens.agg(count("*").alias("weight")), sets, percent
        )
        blocked_sets = _assign_blocks(
            scratch.table(prefixed_sets), shingles, percent, block_sets, scratch
        )
        edges = scratch.table(_find_similarity_edges(blocked_sets, percent, scratch))
        components = scratch.table(_groups(sets, edges, scratch))

        doc_sizes = doc_sets.select(*ROW_KEY, "size", "digest")
        assignments = doc_sizes.join(components, "digest").unionByName(
            doc_sizes.where(col("digest").isNull()), allowMissingColumns=True
        )
        assignments = checkpoint(assignments.drop("digest"))

    representative_key = coalesce("first", struct(*ROW_KEY))
    return documents.result(
        documents.rows.join(assignments.dropDuplicates(ROW_KEY), ROW_KEY),
        n_shingles=col("size"),
        component_id=as_doc_id(representative_key["_id"]),
        n_links=coalesce("links", lit(0)),
        is_representative=representative_key == struct(*ROW_KEY),
    )


class _ShingleSets:
    """A shard's distinct (shingle, row) pairs, sorted by shingle."""

    def __init__(self, rows: pa.Table, width: int) -> None:
        shingles, offsets = Words(pc.ascii_lower(rows["text"])).shingles(width)
        sort_idx, sorted_shingles = sort_hashes(shingles)
        row_idx = parent_row_indices(offsets)[sort_idx]
        is_first = run_start_mask(sorted_shingles) | run_start_mask(row_idx)
        self._rows = rows
        self._shingle = sorted_shingles[is_first]
        self._row = row_idx[is_first]
        self._starts = np.flatnonzero(run_start_mask(self._shingle))
        self._holders = np.diff(self._starts, append=len(self._shingle))

    def counted(self) -> KeyCounts:
        return self._shingle[self._starts], self._holders[:, None]

    def shared(self, global_counts: pa.Table, percent: int) -> pa.Table:
        """Return each row's set size, plus its digest and shared shingles if it could match."""
        counts, _ = decode_totals(global_counts, len(self._starts))
        is_shared = np.repeat(counts[:, 0] > 1, self._holders)
        sizes = np.bincount(self._row, minlength=len(self._rows))
        n_shared = np.bincount(self._row[is_shared], minlength=len(self._rows))
        log_counts = np.repeat(np.log(counts[:, 0]), self._holders)
        is_candidate = (sizes > 0) & (100 * n_shared >= percent * sizes)

        candidate_idx = np.flatnonzero(is_candidate[self._row])
        candidate_idx = candidate_idx[
            np.argsort(self._row[candidate_idx], kind="stable")
        ]
        shingles = self._shingle[candidate_idx].view(np.int64)
        full_sets = np.split(shingles, lengths_to_offsets(sizes * is_candidate)[1:-1])
        digests = [xxhash.xxh3_128_digest(s) if len(s) else None for s in full_sets]
        return pa.table(
            {
                **{name: self._rows[name] for name in ROW_KEY},
                "size": sizes,
                "commonness": np.bincount(self._row, log_counts, len(sizes))
                / np.maximum(sizes, 1),
                "digest": pa.array(digests, pa.binary()),
                "shingles": to_list_array(
                    shingles[is_shared[candidate_idx]],
                    lengths_to_offsets(n_shared * is_candidate),
                ),
            }
        )


def _deduplicate_sets(doc_sets: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct set, with a ``rank`` by shingle frequency, then by hash."""
    rank = floor(F.max("commonness") * 1024) * 2**40 + pmod(xxhash64("digest"), 2**40)
    return (
        doc_sets.where(col("digest").isNotNull())
        .groupBy("digest", "size")
        .agg(
            count("*").alias("copies"),
            F.min(struct(*ROW_KEY)).alias("first"),
            first("shingles").alias("shingles"),
            rank.alias("rank"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _shared_shingles(postings: DataFrame) -> DataFrame:
    """Return the shingles that occur in multiple sets, with their ``token`` and ``core``.

    ``others`` is the number of sets containing the shingle, minus one. A core is identified by
    the highest-ranked set containing the shingle. Among near-duplicates that is the set with the
    fewest edits, so their common shingles end up in a single core.
    """
    shingle_stats = postings.groupBy("shingle").agg(
        (count("*") - 1).alias("others"),
        bit_xor(xxhash64("node")).alias("token"),
        F.max("rank").alias("core"),
    )
    return shingle_stats.where(col("others") > 0)


def _with_prefixes(tokens: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return one row per set with its sorted tokens, cheapest ``prefix`` and prefix ``level``.

    Each prefix token costs one lookup per other set containing it. A candidate accounts for
    ``level`` of the resulting shingle matches, which bounds the number of verifications. ``pivot``
    is the highest-ranked core in the set's shortest prefix, and ``in_core`` is the number of the
    set's shingles in that core.
    """
    weight, level = col("weight"), col("level")
    node_window = Window.partitionBy("node")
    cumulative_window = node_window.orderBy("others", "token").rowsBetween(
        Window.unboundedPreceding, 0
    )
    suffix_weight = F.sum(weight).over(node_window) - F.sum(weight).over(
        cumulative_window
    )
    min_overlap = floor((col("size") * percent + 99) / 100)
    ranked_tokens = (
        tokens.join(sets.select("node", "size", "copies"), "node")
        .withColumns(
            {
                "shared": F.sum(weight).over(node_window),
                "prefix": count("*").over(cumulative_window),
                "level": min_overlap - suffix_weight,
                "reach": suffix_weight + weight,
                "lookups": F.sum("others").over(cumulative_window),
                "matches": F.sum(weight * col("others")).over(cumulative_window),
            }
        )
        .where(col("shared") >= min_overlap)
    )
    max_candidates = least("lookups", try_divide("matches", level))
    cost = col("lookups") + _LOOKUPS_PER_VERIFICATION * max_candidates
    pivot = F.max(when(level - weight < 1, col("core"))).over(node_window)
    sorted_tokens = sort_array(collect_list(struct("prefix", "token", weight, "reach")))
    return (
        ranked_tokens.withColumn("pivot", pivot)
        .groupBy("node", "size", "copies", "pivot")
        .agg(
            sorted_tokens.alias("tokens"),
            F.min(when(level >= 1, struct(cost, "prefix", level))).alias("best"),
            F.sum(when(col("core") == col("pivot"), weight)).alias("in_core"),
        )
        .select("*", "best.prefix", "best.level")
        .drop("best")
    )


def _assign_blocks(
    prefixed_sets: DataFrame,
    shingles: DataFrame,
    percent: int,
    block_sets: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Hash-partition each pivot's sets, choosing the partition count by set count and length.

    The overlap of two sets is at least the sum of their in-core shingle counts minus the core
    size. All sets that would match themselves under this bound therefore match each other. If a
    pivot has multiple partitions, those sets form a ``clique``: a single block that spans the
    partitions and is not compared with itself.
    """
    load = greatest(size("tokens") / _TOKENS_PER_SET, lit(1.0)).alias("load")
    cores = shingles.select(col("core").alias("pivot"), lit(1).alias("core_size"))
    pivots = (
        prefixed_sets.select("pivot", load)
        .unionByName(cores, allowMissingColumns=True)
        .groupBy("pivot")
        .agg(
            ceil(F.sum("load") / block_sets).alias("parts"),
            F.sum("core_size").alias("core"),
        )
    )
    guaranteed_overlap = 2 * col("in_core") - col("core")
    in_clique = (col("parts") > 1) & (
        (100 + percent) * guaranteed_overlap >= 2 * percent * col("size")
    )
    partition = pmod(xxhash64("node"), "parts")
    block_cols = {
        "clique": in_clique,
        "part": partition,
        "block": xxhash64("pivot", when(~in_clique, partition)),
    }
    return scratch.table(
        prefixed_sets.join(scratch.table(pivots), "pivot").withColumns(block_cols)
    )


def _block_pairs(
    blocked_sets: DataFrame, percent: int, scratch: ScratchDir
) -> DataFrame:
    """Return the (``left``, ``right``) block pairs whose best-case bounds pass the filters.

    Besides enough prefix matches, a pair needs enough shingles from its first common token
    onward (positional filtering).
    """
    prefixes = blocked_sets.select(
        "*", inline(F.slice("tokens", 1, col("prefix").cast("int")))
    )
    inverted_index = scratch.table(
        prefixes.groupBy("token", "weight", "block", "clique").agg(
            F.min("size").alias("size"),
            F.min("level").alias("level"),
            F.max("reach").alias("reach"),
        )
    )
    combined_size = col("a.size") + col("b.size")
    positional_filter = (100 + percent) * least(
        "a.reach", "b.reach"
    ) >= percent * combined_size
    prefix_filter = F.sum("weight") >= F.min(least("a.level", "b.level"))
    return (
        inverted_index.alias("a")
        .join(inverted_index.alias("b"), ["token", "weight"])
        .where("a.block < b.block OR a.block = b.block AND NOT a.clique")
        .groupBy(col("a.block").alias("left"), col("b.block").alias("right"))
        .agg((prefix_filter & bool_or(positional_filter)).alias("passes"))
        .where("passes")
        .drop("passes")
    )


def _find_similarity_edges(
    blocked_sets: DataFrame, percent: int, scratch: ScratchDir
) -> DataFrame:
    """Return one edge per block pair and matched set.

    ``other`` is a set in the same component, and ``links`` is the match count for that block pair.
    """
    set_struct = struct(
        "node", "size", "copies", "prefix", "level", "tokens.token", "tokens.weight"
    )
    partitions = blocked_sets.groupBy("block", "part").agg(
        collect_list(set_struct).alias("sets")
    )
    blocks = scratch.table(partitions.drop("part"))
    pairs = _block_pairs(blocked_sets, percent, scratch)
    for side in ("left", "right"):
        pairs = pairs.join(blocks.toDF(side, f"{side}_sets"), side)

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_pairs = zip(batch["left_sets"], batch["right_sets"])
            edges = [
                _compare_blocks(_Block(a.values), _Block(b.values), percent)
                for a, b in batch_pairs
            ]
            yield pa.record_batch(
                list(np.hstack(edges)), names=["node", "other", "links"]
            )

    clique_sets = blocked_sets.where("clique")
    cliques = clique_sets.groupBy("block").agg(
        F.min("node").alias("other"), F.sum("copies").alias("n")
    )
    clique_edges = clique_sets.join(scratch.table(cliques), "block").selectExpr(
        "node", "other", "n - copies"
    )
    return (
        pairs.select("left_sets", "right_sets")
        .mapInArrow(verify_pairs, _EDGES_SCHEMA)
        .union(clique_edges)
    )


class _Block:
    """Columnar view of a block, as per-set arrays and flattened per-token arrays."""

    def __init__(self, sets: pa.StructArray) -> None:
        *scalars, tokens, weights = sets.flatten()
        self.node, self.size, self.copies, prefix_lengths, self.level = (
            f.to_numpy() for f in scalars
        )
        offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
        self.owner = parent_row_indices(offsets)
        self.token = tokens.flatten().to_numpy()
        self.weight = weights.flatten().to_numpy()
        self.in_prefix = (
            np.arange(offsets[-1]) < (offsets[:-1] + prefix_lengths)[self.owner]
        )

    def weights(self, mask: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Build a set-by-token weight matrix of entries in ``mask``. ``tokens`` must be sorted."""
        col_idx = np.searchsorted(tokens, self.token).clip(max=len(tokens) - 1)
        is_present = mask & (tokens[col_idx] == self.token)
        matrix = np.zeros((len(self.node), len(tokens)))
        matrix[self.owner[is_present], col_idx[is_present]] = self.weight[is_present]
        return matrix


def _intersection_sizes(
    a: _Block, mask_a: np.ndarray, b: _Block, mask_b: np.ndarray
) -> np.ndarray:
    """Count the shingles each set in ``a`` shares with each in ``b``, over the selected tokens."""
    common_tokens = np.intersect1d(a.token[mask_a], b.token[mask_b])
    overlap = np.zeros((len(a.node), len(b.node)))
    for start in range(0, len(common_tokens), _TOKENS_PER_PRODUCT):
        tokens = common_tokens[start : start + _TOKENS_PER_PRODUCT]
        overlap += a.weights(mask_a, tokens) @ np.sign(b.weights(mask_b, tokens)).T
    return overlap


def _compare_blocks(a: _Block, b: _Block, percent: int) -> np.ndarray:
    """Filter and verify the pairs between two blocks, and reduce the matches to one row per set."""
    is_candidate = _intersection_sizes(
        a, a.in_prefix, b, b.in_prefix
    ) >= np.minimum.outer(a.level, b.level)
    if a.node[0] == b.node[0]:
        is_candidate = np.triu(is_candidate, 1)
    overlap = _intersection_sizes(
        a, is_candidate.any(1)[a.owner], b, is_candidate.any(0)[b.owner]
    )
    is_match = is_candidate & (
        100 * overlap >= percent * (np.add.outer(a.size, b.size) - overlap)
    )

    labels_a = a.node
    labels_b = b.node
    sentinel = np.iinfo(np.int64).max
    while True:
        labels_b = np.minimum(
            labels_b, np.where(is_match, labels_a[:, None], sentinel).min(0)
        )
        new_labels_a = np.minimum(
            labels_a, np.where(is_match, labels_b, sentinel).min(1)
        )
        if np.array_equal(new_labels_a, labels_a):
            break
        labels_a = new_labels_a
    edges = np.hstack(
        [
            [a.node, labels_a, is_match @ b.copies],
            [b.node, labels_b, a.copies @ is_match],
        ]
    )
    return edges[:, edges[2] > 0]


def _groups(sets: DataFrame, edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each ``digest`` to its component's ``first`` row key and its per-row ``links`` count."""
    roots = connected_components(edges.select("node", "other"), [])
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    labeled_sets = scratch.table(
        sets.join(roots, "node", "left")
        .join(link_counts, "node", "left")
        .select(
            "digest",
            "first",
            coalesce("root", "node").alias("root"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("links"),
        )
    )
    representatives = scratch.table(
        labeled_sets.groupBy("root").agg(F.min("first").alias("first"))
    )
    return labeled_sets.drop("first").join(representatives, "root").drop("root")
