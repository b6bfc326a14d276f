"""Near-duplicate clustering using an exact Jaccard similarity join on word shingle sets.

1. Prefilter documents that have too many unique shingles to reach the similarity threshold.
2. Partition the sets into bounded-size shards, mostly co-locating similar sets, and search each
   shard with DivideSkip. This connects nearly all matches, including large groups of duplicates.
   Identical sets within a shard are deduplicated before the next step.
3. Apply prefix filtering: two matching sets must share one of their rarest shingles. Sets that share
   one with another group are repartitioned by those shingles. Each set then probes the shards where
   such a shingle belongs to a different group, so no match is missed.

Shingles are compared by 64-bit hash.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martloom.llm.arrays import (
    rebatch_by_text_size,
    combine_hashes,
    flatten_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    split_words,
    to_list_array,
)
from martloom.llm.corpus import (
    DOCUMENT_KEY,
    join_on_document_key,
    body,
    key_columns,
    releasing_shuffles,
    total_text_bytes,
)
from martloom.llm.divide_skip import ShardIndex
from martloom.llm.repeats import find_repeats
from martloom.operators.graphs import connected_components
from martloom.operators.skew import HotKeys, lookup_join, skewed_join
from martloom.scratch import (
    materialize_with_cleanup,
    materialize,
    materialize_and_count,
)
from martloom.session import pickle_module_by_value, get_shuffle_partitions

pickle_module_by_value(__name__)

# Min and max shard capacity in shingles. Within this range, aim for one shard per shuffle partition.
SHARD_SIZES = (2**16, 2**20)

_TEXT_BYTES_PER_BATCH = 2**20
_SHINGLE_SET_SCHEMA = "id bigint, tag bigint, doc_id bigint, size bigint, digest binary, shingles array<bigint>"
# These two estimates only affect the number of tasks.
_BYTES_PER_WORD = 6
_CANDIDATE_FRACTION = 0.25
# Fixed cost per set, in shingles, which bounds the number of sets in a shard.
_SET_OVERHEAD = 32
_DOCUMENT_COLUMNS = (*DOCUMENT_KEY, "doc_id", "size")


@dataclass(frozen=True)
class NearDuplicates:
    """Groups of near-duplicate documents, with one row in ``members`` per document key.

    The columns are ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest ``doc_id``),
    ``is_first`` (true for the group's smallest key) and ``rows`` (the document's input row count).
    """

    members: DataFrame

    def for_each_row(self) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id)`` for every input row."""
        row = F.struct("doc_id", "n_shingles", "component_id")
        return self.members.select(
            F.inline(F.array_repeat(row, F.col("rows").cast("int")))
        )

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs`` to one row per group, even if its first document has duplicate rows."""
        first_docs = join_on_document_key(
            docs, self.members.filter("is_first").select(*DOCUMENT_KEY), "inner"
        )
        keyed = first_docs.select(*key_columns(), F.struct("*").alias("row"))
        row_number = F.row_number().over(
            Window.partitionBy(*DOCUMENT_KEY).orderBy(F.xxhash64(F.to_json("row")))
        )
        return (
            keyed.withColumn("copy", row_number)
            .filter(F.col("copy") == 1)
            .select("row.*")
        )


def _compute_shingles(
    batch: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and their source row indices."""
    words = split_words([text.lower() for text in batch["body"].to_pylist()])
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that one with fewer than `width` words still yields a shingle.
    starts = words.offsets[:-1] + np.arange(len(lengths)) * (width - 1)
    padded = np.zeros(len(words.hashes) + len(lengths) * (width - 1), np.uint64)
    padded[concat_ranges(starts, lengths)] = words.hashes
    counts = np.maximum(lengths - width + 1, lengths > 0)
    shifted = (
        padded[shift : len(padded) - width + 1 + shift] for shift in range(width)
    )
    shingles = combine_hashes(*shifted)[concat_ranges(starts, counts)]
    for start, stop in pairwise(lengths_to_offsets(counts).tolist()):
        shingles[start:stop].sort()
    row_indices = np.repeat(np.arange(len(counts)), counts)
    distinct_mask = run_start_mask(shingles, row_indices)
    return shingles[distinct_mask], row_indices[distinct_mask]


def _prefilter_fraction(percent: int) -> float:
    """Return the fraction of the hash space needed to rule out a mostly unique set."""
    return min(1.0, 1.6 * (100 - percent) / 100)


def _prefilter_mask(shingles: np.ndarray, percent: int) -> np.ndarray:
    return shingles >> np.uint64(32) < round(_prefilter_fraction(percent) * 2**32)


def _generate_postings(
    width: int, percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for batch in rebatch_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
        shingles, row_indices = _compute_shingles(batch, width)
        sample_indices = np.flatnonzero(_prefilter_mask(shingles, percent))
        keys = (
            batch[name].to_numpy()[row_indices[sample_indices]] for name in DOCUMENT_KEY
        )
        yield np.stack([shingles[sample_indices].view(np.int64), *keys])


def _count_shared_shingles(records: np.ndarray) -> pa.Table:
    by_document = pa.table(list(records), DOCUMENT_KEY).group_by(
        DOCUMENT_KEY, use_threads=False
    )
    return by_document.aggregate([([], "count_all")]).rename_columns(
        {"count_all": "shared"}
    )


def _build_candidate_sets(
    width: int, percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's set size, plus its shingles and digest if it passes the prefilter."""
    for batch in rebatch_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
        shingles, row_indices = _compute_shingles(batch, width)
        sizes = np.bincount(row_indices, minlength=len(batch))
        sample_counts = np.bincount(
            row_indices[_prefilter_mask(shingles, percent)], minlength=len(batch)
        )
        unique_counts = sample_counts - batch["shared"].fill_null(0).to_numpy()
        is_candidate = 100 * (sizes - unique_counts) >= percent * sizes
        candidate_shingles, offsets = shingles[is_candidate[row_indices]].view(
            np.int64
        ), lengths_to_offsets(sizes * is_candidate)
        digests = [
            (
                xxhash.xxh3_128_digest(candidate_shingles[start:stop])
                if start < stop
                else None
            )
            for start, stop in pairwise(offsets.tolist())
        ]
        columns = {name: batch[name] for name in (*DOCUMENT_KEY, "doc_id")}
        columns |= {"size": sizes, "digest": pa.array(digests, pa.binary())}
        yield pa.record_batch(
            columns | {"shingles": to_list_array(offsets, candidate_shingles)}
        )


def _total_set_cost() -> Column:
    return F.sum(F.col("size") + _SET_OVERHEAD)


def _pieces(rows: DataFrame, key: str, capacity: int) -> DataFrame:
    """Compute how many splits (``pieces``) each key needs for every split to fit in a shard."""
    return rows.groupBy(key).agg(F.ceil(_total_set_cost() / capacity).alias("pieces"))


def _assign_shards(sets: DataFrame, capacity: int) -> DataFrame:
    """Assign each set a ``shard`` by its ``locality`` key, initially its smallest shingle.

    Hot keys that exceed the shard capacity are salted. Their sets are assigned twice so that shards
    overlap and local clusters can be merged into whole groups. ``home`` marks the primary assignment.
    """
    num_shards = math.ceil((sets.agg(_total_set_cost()).first()[0] or 1) / capacity)
    hot_keys = materialize(
        _pieces(sets, "locality", capacity).filter("pieces > 1"), "crowded"
    )
    primary_flags = F.when(F.isnull("pieces"), F.lit([True])).otherwise(
        F.lit([True, False])
    )
    salt = F.pmod(F.xxhash64("node", "home"), F.col("pieces"))
    return (
        lookup_join(sets, hot_keys, "locality", "left")
        .withColumn("home", F.explode(primary_flags))
        .withColumn("shard", F.pmod(F.xxhash64("locality", salt), F.lit(num_shards)))
    )


def _cluster_shard(percent: int, seats: pa.Table) -> pa.Table:
    """Add each row's ``group``. Among identical sets, only one primary row keeps its shingles."""
    seats = seats.sort_by(
        [(name, "descending") for name in ("locality", "digest", "home", "node")]
    )
    distinct_mask = run_start_mask(seats["digest"].to_numpy())
    sizes, shingles = flatten_list_array(seats["shingles"].filter(distinct_mask))
    index = ShardIndex(sizes, shingles, np.arange(len(sizes)), percent)
    labels = index.connect()[np.cumsum(distinct_mask) - 1]
    min_node_ids = np.full(len(sizes), np.iinfo(np.int64).max)
    np.minimum.at(min_node_ids, labels, seats["node"].to_numpy())
    keep_indices = pa.array(
        np.arange(len(seats)), mask=~(distinct_mask & seats["home"].to_numpy())
    )
    columns = dict(zip(seats.column_names, seats.columns, strict=True))
    columns |= {
        "shingles": seats["shingles"].take(keep_indices),
        "group": min_node_ids[labels],
    }
    return pa.table(columns)


def _cluster_within_shards(
    texts: DataFrame, words: float, width: int, percent: int, capacity: int
) -> DataFrame:
    """Return each row's shard assignments and local ``group``; both are null for non-candidates."""
    shared_counts = find_repeats(
        texts,
        partial(_generate_postings, width, percent),
        _count_shared_shingles,
        "id bigint, tag bigint, shared bigint",
        expected=words * _prefilter_fraction(percent),
    )
    texts_with_counts = texts.join(
        materialize(shared_counts, "shared"), list(DOCUMENT_KEY), "left"
    )
    shingled = texts_with_counts.mapInArrow(
        partial(_build_candidate_sets, width, percent), _SHINGLE_SET_SCHEMA
    ).withColumns(
        {"node": F.monotonically_increasing_id(), "locality": F.get("shingles", 0)}
    )
    sets = materialize(shingled, "sets")
    assignments = _assign_shards(sets.filter(F.isnotnull("digest")), capacity)
    schema = assignments.withColumn("group", F.col("node")).schema.toNullable()
    shards = assignments.groupBy("shard")
    clustered = shards.applyInArrow(
        lambda table: _cluster_shard(percent, table), schema
    )
    singletons = sets.filter(F.isnull("digest")).select(*_DOCUMENT_COLUMNS)
    return clustered.drop("digest").unionByName(singletons, allowMissingColumns=True)


def _build_set_prefixes(
    sets: DataFrame, set_groups: DataFrame, percent: int
) -> DataFrame:
    """Return each set's prefix: its rarest shingles, at least one of which any match must share.

    Shingles confined to one group within one shard are treated as the rarest and omitted.
    """
    postings = sets.select("node", "group", F.explode("shingles").alias("shingle"))
    cross_group_shingles = (
        postings.groupBy("shingle")
        .agg(
            F.count("*").alias("uses"),
            (F.min("group") < F.max("group")).alias("bridging"),
        )
        .filter("bridging")
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("uses", "shingle")))["shingle"]
    cross_group_postings = lookup_join(
        postings.drop("group"), materialize(cross_group_shingles, "bridging"), "shingle"
    )
    min_overlap = F.expr(f"({percent} * size + 99) div 100")
    prefix_length = F.greatest(F.size("rarest") - min_overlap + 1, F.lit(0)).cast("int")
    return (
        cross_group_postings.groupBy("node")
        .agg(rarest_first.alias("rarest"))
        .join(set_groups.select("node", "size", "standing"), "node")
        .withColumn("shingle", F.explode(F.slice("rarest", 1, prefix_length)))
        .drop("rarest")
    )


def _find_cross_group_shingles(prefixes: DataFrame) -> DataFrame:
    """Keep prefix shingles shared across groups.

    Adds each shingle's prefix count (``holders``) and highest group priority (``top``).
    """
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("standing").alias("bottom"),
        F.max("standing").alias("top"),
    )
    return lookup_join(
        prefixes, shingle_stats.filter("bottom < top").drop("bottom"), "shingle"
    )


def _reassign_shards(contested: DataFrame, capacity: int) -> DataFrame:
    """Assign each set a new ``shard``, keyed by its prefix shingle that occurs in the most prefixes.

    A near-duplicate's smallest shingle may come from an edit, so the initial partitioning scatters
    a few copies of a common text across all shards. Without reassignment, all the other copies would
    have to probe every shard.
    """
    locality = F.max(F.struct("holders", "shingle"))["shingle"].alias("locality")
    sets = materialize(
        contested.groupBy("node", "size", "standing").agg(locality), "localities"
    )
    return (
        _assign_shards(sets, capacity)
        .filter("home")
        .select("node", "standing.group", "shard")
    )


def _visits(contested: DataFrame, hosts: DataFrame) -> DataFrame:
    """Return the shards each set must probe. For any two groups, the smaller probes the larger."""
    sharded_prefixes = contested.join(hosts.select("node", "shard"), "node")
    max_priorities = sharded_prefixes.groupBy("shingle", "shard").agg(
        F.max("standing").alias("top")
    )
    is_lower_priority = F.col("standing") < F.col("top")
    hot_keys = HotKeys(contested, "shingle")
    candidates = skewed_join(
        contested.filter(is_lower_priority).drop("top"),
        max_priorities,
        "shingle",
        hot=hot_keys,
    )
    return (
        candidates.filter(is_lower_priority)
        .select("node", "standing.group", "size", "shard")
        .distinct()
    )


def _probe_shard(percent: int, seats: pa.Table) -> pa.Table:
    """Find cross-group links between a shard's probe sets (``asking``) and its build-side sets."""
    seats = seats.sort_by(
        [(name, "ascending") for name in ("asking", "locality", "node")]
    )
    groups = seats["group"].to_numpy()
    index = ShardIndex(*flatten_list_array(seats["shingles"]), groups, percent)
    probe_indices = np.flatnonzero(seats["asking"].to_numpy()).tolist()
    num_build_rows = len(seats) - len(probe_indices)
    matches = [
        (query, other)
        for query in probe_indices
        for other in index.links(query, num_build_rows)
    ]
    endpoints = groups[np.array(matches, np.int64).reshape(-1, 2).T]
    return pa.table({"a": endpoints[0], "b": endpoints[1]})


def _find_cross_group_links(
    sets: DataFrame, set_groups: DataFrame, percent: int, capacity: int
) -> DataFrame:
    """Find all remaining links between groups, replicating shards that receive too many probes."""
    priorities = set_groups.groupBy("group").agg(
        F.struct(F.count("*"), "group").alias("standing")
    )
    prefixes = materialize(
        _build_set_prefixes(
            sets, lookup_join(set_groups, priorities, "group"), percent
        ),
        "prefixes",
    )
    shared_prefixes = materialize(_find_cross_group_shingles(prefixes), "contested")
    build_sets = materialize(_reassign_shards(shared_prefixes, capacity), "hosts")
    probes = materialize(_visits(shared_prefixes, build_sets), "visits")
    replica_counts = _pieces(probes, "shard", capacity)
    probe_salt = F.pmod(F.xxhash64("node"), F.col("pieces"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))

    def salt_rows(rows: DataFrame, salt: Column, is_probe: bool) -> DataFrame:
        return rows.select(
            "node",
            "group",
            "shard",
            salt.alias("piece"),
            F.lit(is_probe).alias("asking"),
        )

    salted_probes = salt_rows(
        lookup_join(probes, replica_counts, "shard"), probe_salt, is_probe=True
    )
    assignments = salted_probes.union(
        salt_rows(build_sets.join(replica_counts, "shard"), all_salts, is_probe=False)
    )
    shards = assignments.join(
        sets.select("node", "locality", "shingles"), "node"
    ).groupBy("shard", "piece")
    return shards.applyInArrow(
        lambda table: _probe_shard(percent, table), "a bigint, b bigint"
    )


def _make_group_merger(links: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform for materialized rows that merges the groups connected by ``links``."""
    links, num_links = materialize_and_count(links, "links")
    if not num_links:
        return lambda rows: rows
    components = connected_components(links).select(
        F.col("node").alias("group"), "first"
    )
    merged_group = F.coalesce("first", "group")
    return (
        lambda rows: lookup_join(rows, components, "group", "left")
        .withColumn("group", merged_group)
        .drop("first")
    )


def _build_membership(rows: DataFrame) -> DataFrame:
    """Return one row per document, labelled with its group's first document (itself if ungrouped)."""
    documents = rows.groupBy(*_DOCUMENT_COLUMNS, "group").agg(
        F.count("*").alias("rows")
    )
    documents = materialize(documents, "documents")
    doc_key = F.struct(*DOCUMENT_KEY, "doc_id")
    grouped = documents.filter(F.isnotnull("group"))
    labelled = lookup_join(
        grouped, grouped.groupBy("group").agg(F.min(doc_key).alias("first")), "group"
    )
    singletons = documents.filter(F.isnull("group")).withColumn("first", doc_key)
    return singletons.unionByName(labelled).select(
        *DOCUMENT_KEY,
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        (F.col("first") == doc_key).alias("is_first"),
        "rows",
    )


@releasing_shuffles
def find_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> NearDuplicates:
    """Find connected components of documents with a Jaccard similarity of at least ``percent``.

    Each document is represented by its distinct ``width``-word shingles, with ASCII letters
    lower-cased. A shorter text forms a single shingle. A null text, or one without words, has an
    empty set and matches nothing. Duplicate rows count as one document. A null id is used as the
    ``component_id`` only if the group has no other id. Texts may be of any length, and empty input
    produces an empty result.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be at least 1, and percent from 1 to 100")
    texts = docs.select(*key_columns(), F.col("doc_id").cast("bigint"), body())
    spark = docs.sparkSession
    estimated_words = total_text_bytes(docs) / _BYTES_PER_WORD
    shingles_per_partition = round(
        estimated_words * _CANDIDATE_FRACTION / get_shuffle_partitions(spark)
    )
    capacity = min(max(shingles_per_partition, SHARD_SIZES[0]), SHARD_SIZES[1])
    cluster_shards = partial(
        _cluster_within_shards, texts, estimated_words, width, percent, capacity
    )
    assignments = materialize_with_cleanup(spark, cluster_shards, "shards")

    replicas_by_node = assignments.filter(F.isnotnull("pieces")).groupBy("node")
    overlaps = replicas_by_node.agg(
        F.min("group").alias("a"), F.max("group").alias("b")
    )
    merge_across_shards = _make_group_merger(overlaps.filter("a < b").drop("node"))
    sets = assignments.filter(F.isnotnull("shingles"))
    set_groups = materialize(
        merge_across_shards(sets.select("node", "size", "group")), "homes"
    )
    merge_across_groups = _make_group_merger(
        _find_cross_group_links(sets, set_groups, percent, capacity)
    )
    grouped = merge_across_groups(
        merge_across_shards(
            assignments.filter("home").select(*_DOCUMENT_COLUMNS, "group")
        )
    )
    singletons = assignments.filter(F.isnull("group")).select(
        *_DOCUMENT_COLUMNS, "group"
    )
    return NearDuplicates(_build_membership(singletons.unionByName(grouped)))
