"""Exact Jaccard similarity self-join on documents' word shingles, using grouped prefix filtering.

Shingles are ordered globally by ascending frequency. Two sets can then meet the threshold only if their prefixes
overlap. Sets with the same size and prefix are collapsed into a group, candidate group pairs are generated and
filtered on their prefixes, and only the remaining pairs are expanded to their members and verified.

Three optimizations limit the cost:

- Most documents have no near duplicates. A single prefilter pass over a subset of their shingles rules them out.
- Identical sets are deduplicated before the join and represented by their smallest id.
- Connected components don't need every edge. Sets are first compared with one pivot set per prefix shingle, and then
  only pairs still in different components are checked. Cost is roughly linear in the size of a near-duplicate cluster.

Any shingle, set, group or component can be a heavily skewed key. Large groups are split into subgroups, counts for
the most frequent shingles are broadcast to avoid a shuffle join, and the joins on all other such keys are salted.

Shingles are compared by 64-bit hash. The collision probability for two 10,000-word texts is about 1 in 10^11.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    md5,
    min_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from loanloom.llm.arrays import offsets_to_parent_indices
from loanloom.llm.components import connected_components
from loanloom.llm.corpus import (
    map_texts,
    filter_by_doc_ids,
    materialize_aggregate,
    select_texts,
    sanitize_text,
)
from loanloom.llm.shingles import shingle_sets
from loanloom.operators.counters import find_duplicate_keys
from loanloom.operators.joins import lookup_join, lookup_join_all
from loanloom.sources.scratch import materialize, compute_and_materialize

# The fraction of shingles sampled by the prefilter, as a multiple of the fraction in a prefix.
_PROBE_MARGIN = 1.5
# Groups that share a prefix shingle are joined in tiles of about this many groups per side.
_TILE_GROUPS = 1024
# Larger groups are split into subgroups of about this many members, which are then paired as separate groups.
_GROUP_MEMBERS = 1024
# A shingle is a hot key if it exceeds 1/N of all shared shingle occurrences, so there are fewer than N hot keys.
_HOT_SHINGLES = 2**16


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``."""

    threshold: float = 0.75
    width: int = 5

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the width at least 1"
            )

    def reached(self, part: Column, total: Column) -> Column:
        """Check whether ``part / total`` meets the threshold, using exact integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return (
            part.cast("long") * ratio.denominator
            >= total.cast("long") * ratio.numerator
        )


def find_duplicate_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A text that is null or has no words has no shingles and matches nothing. The result has one row per id: null ids
    are dropped, and an id with multiple texts uses the text that sorts first.
    """

    def compute_components() -> DataFrame:
        members, sets = _prepare_shingle_sets(docs, similarity)
        grouped = _split_large_groups(sets)
        components = connected_components(
            _verified(_pivot_pairs(grouped, similarity), sets, similarity)
        )
        sets_with_components = grouped.join(
            components.withColumnRenamed("node", "set_id"), "set_id", "left"
        )
        cross_component_edges = _verified(
            _cross_component_pairs(sets_with_components, similarity), sets, similarity
        )
        if not cross_component_edges.isEmpty():
            components = connected_components(
                cross_component_edges.select("a", "b").union(components)
            )
        doc_components = lookup_join(
            members,
            components.withColumnRenamed("node", "set_id"),
            ["set_id"],
            spread_by="doc_id",
        )
        return doc_components.select(
            "doc_id",
            "n_shingles",
            coalesce("component", "set_id").alias("component_id"),
        )

    return compute_and_materialize(docs.sparkSession, compute_components)


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the mapping from documents to sets.

    The pairs have ``a``, ``b`` and ``similarity``, with ``a < b``. The mapping has ``doc_id``, ``n_shingles`` and
    ``set_id``, the smallest id with the same non-empty set, which represents that set in the pairs. The pair count is
    quadratic in the size of a near-duplicate cluster; ``find_duplicate_components`` avoids enumerating them. See that
    function for the handling of nulls, empty texts and duplicate ids.
    """
    members, sets = _prepare_shingle_sets(docs, similarity)
    grouped = _split_large_groups(sets)
    entries = _explode_prefixes(
        materialize_aggregate(grouped.dropDuplicates(["group"]))
    )
    pairs = _candidate_group_pairs(
        entries.filter(_prefix_filter_for_size("size", similarity)),
        entries,
        lit(True),
        similarity,
    )
    return (
        _verified(
            _expand_group_pairs(pairs, grouped.select("group", "set_id")),
            sets,
            similarity,
        ),
        members,
    )


def count_links(links: DataFrame, members: DataFrame) -> DataFrame:
    """Count matches per ``doc_id`` as ``n_links``, including exact duplicates, from ``find_similar_pairs`` output."""
    member_counts = materialize_aggregate(members.groupBy("set_id").count())
    directed_edges = links.selectExpr("stack(2, a, b, b, a) AS (set_id, partner)")
    partner_counts = lookup_join(
        directed_edges,
        member_counts.toDF("partner", "count"),
        ["partner"],
        spread_by="set_id",
    ).select("set_id", "count")
    link_counts = (
        partner_counts.union(member_counts)
        .groupBy("set_id")
        .agg((F.sum("count") - 1).alias("n_links"))
    )
    return lookup_join(
        members, materialize_aggregate(link_counts), ["set_id"], spread_by="doc_id"
    ).select("doc_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the original row with the smallest id in each near-duplicate component."""
    keyed_docs = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    deduplicated = filter_by_doc_ids(
        keyed_docs,
        find_duplicate_components(docs, similarity).filter("doc_id = component_id"),
    )
    if not find_duplicate_keys(
        keyed_docs.filter("doc_id IS NOT NULL"), ["doc_id"]
    ).isEmpty():
        deduplicated = deduplicated.groupBy("doc_id").agg(
            min_by("row", sanitize_text("row.text")).alias("row")
        )
    return deduplicated.select("row.*")


def _prepare_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``set_id``, and the frequency-ordered shingle sets that could match a different set."""
    texts = select_texts(docs).filter("doc_id IS NOT NULL")
    prefilter_results = materialize_aggregate(_prefilter_documents(texts, similarity))
    texts = (
        filter_by_doc_ids(texts, prefilter_results.filter("n_shingles IS NULL"))
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
    )
    schema = "doc_id long, n_shingles long, digest binary, shingles array<long>"
    shingled = materialize_aggregate(
        map_texts(texts, partial(_shingle_batch, similarity.width), schema)
    )

    canonical_ids = materialize_aggregate(
        shingled.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("set_id"))
    )
    members = lookup_join(
        shingled.drop("shingles"), canonical_ids, ["digest"], spread_by="doc_id"
    )
    members = members.selectExpr(
        "doc_id", "n_shingles", "nvl(set_id, doc_id) AS set_id"
    )
    singletons = prefilter_results.filter("n_shingles IS NOT NULL").selectExpr(
        "doc_id", "n_shingles", "doc_id AS set_id"
    )
    sets = shingled.selectExpr(
        "doc_id AS set_id", "n_shingles AS size", "shingles"
    ).join(canonical_ids, "set_id", "left_semi")
    return members.union(singletons), materialize_aggregate(
        _rank_shingles(sets, similarity)
    )


def _prefilter_documents(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return every ``doc_id``, with ``n_shingles`` set only if the document provably has no matches.

    A shingle unique to one text can't be in any intersection. Shingles in one hash range are counted across the whole
    corpus, and a document with too many unique shingles in that range alone can't meet the threshold.
    """
    sample_fraction = min(_PROBE_MARGIN * (1 - similarity.threshold), 1)
    max_hash = int(sample_fraction * (2**64 - 1)) - 2**63 - (sample_fraction == 1)
    width = similarity.width

    def sample_shingles(batch: pa.RecordBatch) -> list:
        hashes, offsets = shingle_sets(batch["text"], width)
        doc_indices = offsets_to_parent_indices(offsets)[hashes <= max_hash]
        shingles, first_indices, counts = np.unique(
            hashes[hashes <= max_hash], return_index=True, return_counts=True
        )
        return [
            shingles,
            counts,
            batch["doc_id"].take(doc_indices[first_indices]),
            np.diff(offsets)[doc_indices[first_indices]],
        ]

    sampled = map_texts(
        texts, sample_shingles, "shingle long, uses long, doc_id long, size long"
    )
    doc_id = F.max("doc_id").alias("doc_id")
    size = F.max("size").alias("size")
    unique_shingles = (
        sampled.groupBy("shingle")
        .agg(F.sum("uses").alias("uses"), doc_id, size)
        .filter("uses = 1")
    )
    partial_counts = unique_shingles.selectExpr(
        "doc_id", "size", "1 AS own", "0 AS rows"
    )
    partial_counts = partial_counts.union(texts.selectExpr("doc_id", "NULL", "0", "1"))
    is_singleton = (F.sum("rows") == 1) & ~similarity.reached(
        F.max("size") - F.sum("own"), F.max("size")
    )
    return partial_counts.groupBy("doc_id").agg(
        when(is_singleton, F.max("size")).alias("n_shingles")
    )


def _shingle_batch(width: int, batch: pa.RecordBatch) -> list:
    hashes, offsets = shingle_sets(batch["text"], width)
    digests = [
        xxh3_128_digest(hashes[start:end].tobytes()) for start, end in pairwise(offsets)
    ]
    return [
        batch["doc_id"],
        np.diff(offsets),
        digests,
        pa.ListArray.from_arrays(offsets, hashes),
    ]


def _rank_shingles(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``set_id``, ``size``, the ``shared`` shingles by ascending frequency, their ``prefix`` and the ``group``.

    Shingles unique to a set would sort first. They can't match, so they only count towards the set's size, and sets
    whose prefixes differ only in such shingles share a group.
    """
    exploded = sets.select("set_id", "size", explode("shingles").alias("shingle"))
    sorted_shingles = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    ranked = (
        _shared_shingles(exploded)
        .groupBy("set_id", "size")
        .agg(sorted_shingles.alias("shared"))
    )
    ranked = ranked.withColumn("n_shared", F.size("shared"))
    prefix = F.filter(
        "shared",
        lambda _, position: similarity.reached(col("n_shared") - position, col("size")),
    )
    candidates = ranked.filter(
        similarity.reached(col("n_shared"), col("size"))
    ).withColumn("prefix", prefix)
    return candidates.withColumn("group", _digest("size", "n_shared", "prefix"))


def _shared_shingles(shingles: DataFrame) -> DataFrame:
    """Return the rows whose ``shingle`` occurs more than once, with its ``count``. Hot keys use a broadcast join."""
    frequencies = materialize_aggregate(
        shingles.groupBy("shingle").count().filter("count > 1")
    )
    total = frequencies.agg(F.sum("count")).first()[0] or 0
    is_hot = col("count") > total // _HOT_SHINGLES
    hot_keys = broadcast(frequencies.filter(is_hot))
    non_hot_rows = shingles.join(hot_keys, "shingle", "left_anti").join(
        frequencies.filter(~is_hot), "shingle"
    )
    return shingles.join(hot_keys, "shingle").unionByName(non_hot_rows)


def _split_large_groups(sets: DataFrame) -> DataFrame:
    """Split large groups into subgroups, each with its own ``group`` key, and drop the ``shared`` column."""
    large_groups = (
        sets.groupBy("group")
        .agg(ceil(count("*") / _GROUP_MEMBERS).alias("parts"))
        .filter("parts > 1")
    )
    sets = lookup_join(
        sets.drop("shared"),
        materialize_aggregate(large_groups),
        ["group"],
        spread_by="set_id",
    )
    sets = sets.withColumn("part", pmod(xxhash64("set_id"), col("parts")))
    return sets.withColumn("group", _digest("group", "part")).drop("parts", "part")


def _digest(*columns: str) -> Column:
    return unhex(md5(to_json(struct(*columns))))


def _explode_prefixes(groups: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per group and prefix ``shingle``. ``rest`` counts that shingle and all later ones in the set."""
    entries = groups.select(
        "group",
        "size",
        "n_shared",
        *extra_columns,
        posexplode("prefix").alias("place", "shingle"),
    )
    return entries.withColumn("rest", col("n_shared") - col("place")).drop("place")


def _size_and_position_filter(similarity: SimilarityConfig) -> Column:
    """Build the size and positional filter for entries ``x`` and ``y``, assuming this is their first common shingle."""
    max_overlap = least("x.rest", "y.rest")
    return similarity.reached(max_overlap, col("x.size") + col("y.size") - max_overlap)


def _prefix_filter_for_size(
    min_size_column: str, similarity: SimilarityConfig
) -> Column:
    """Build a filter for the shorter prefix that any matching set of size ``min_size_column`` or more must overlap."""
    return similarity.reached(
        col("rest"), col("size") + col(min_size_column) - col("rest")
    )


def _pivot_entry(*columns: str) -> Column:
    """Select a shingle's pivot: the entry with the largest fraction of its set remaining."""
    sort_key = struct(col("rest") / col("size"), col("n_shared") / col("size"), "group")
    return max_by(struct(*columns), sort_key)


def _pivot_pairs(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each group member ``a`` with the pivot set ``b`` for each of the group's prefix shingles."""
    groups = sets.groupBy("group").agg(
        F.min("set_id").alias("leader"),
        *(first(column).alias(column) for column in ("size", "n_shared", "prefix")),
    )
    entries = _explode_prefixes(materialize_aggregate(groups), "leader")
    pivots = materialize_aggregate(
        entries.groupBy("shingle").agg(
            _pivot_entry("leader", "size", "rest").alias("x")
        )
    )
    entries = entries.select("shingle", struct("group", "size", "rest").alias("y"))
    joined = lookup_join(entries, pivots, ["shingle"], "inner", spread_by="y")
    pairs = (
        joined.filter(_size_and_position_filter(similarity))
        .select("x.leader", "y.group")
        .distinct()
    )
    return (
        pairs.join(sets.select("group", "set_id"), "group")
        .selectExpr("set_id AS a", "leader AS b")
        .filter("a != b")
    )


def _cross_component_pairs(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return all candidate pairs of sets in different components, splitting groups by ``component``.

    At least one set in each pair must be outside the component that contains their common shingle's pivot.
    """
    sets = sets.withColumn("component", coalesce("component", "set_id"))
    sets = materialize(
        sets.withColumn("group", _digest("group", "component")).drop("shared")
    )
    entries = _explode_prefixes(sets.dropDuplicates(["group"]), "component")
    may_link_components = (F.min("component") < F.max("component")) & bool_or(
        _prefix_filter_for_size("size", similarity)
    )
    pivot_component = when(
        may_link_components, _pivot_entry("component")["component"]
    ).alias("main")
    candidate_shingles = (
        entries.groupBy("shingle")
        .agg(pivot_component, F.min("size").alias("smallest"))
        .filter("main IS NOT NULL")
    )
    entries = lookup_join(
        entries,
        materialize_aggregate(candidate_shingles),
        ["shingle"],
        "inner",
        spread_by="`group`",
    )
    entries = materialize(
        entries.filter(_prefix_filter_for_size("smallest", similarity))
    )
    is_cross_component = col("x.component") != col("y.component")
    pairs = _candidate_group_pairs(
        entries.filter("component != main"), entries, is_cross_component, similarity
    )
    return _expand_group_pairs(pairs, sets.select("group", "set_id"))


def _candidate_group_pairs(
    left: DataFrame, right: DataFrame, condition: Column, similarity: SimilarityConfig
) -> DataFrame:
    """Return distinct group pairs that pass the filters on any shingle. Frequent shingles are tiled to limit skew."""
    side_flags = left.selectExpr("shingle", "1 AS x", "0 AS y").union(
        right.selectExpr("shingle", "0", "1")
    )
    band_counts = [
        ceil(F.sum(side) / _TILE_GROUPS).alias(f"{side}_bands") for side in "xy"
    ]
    tile_grid = materialize_aggregate(
        side_flags.groupBy("shingle").agg(*band_counts).filter("x_bands * y_bands > 1")
    )

    def assign_tiles(entries: DataFrame, side: str, other_side: str) -> DataFrame:
        entries = entries.select(
            "shingle", struct(*entries.drop("shingle").columns).alias(side)
        )
        entries = lookup_join(entries, tile_grid, ["shingle"], spread_by=side).fillna(
            1, ["x_bands", "y_bands"]
        )
        hashed_band = pmod(xxhash64(f"{side}.group"), col(f"{side}_bands")).alias(
            f"{side}_band"
        )
        replicated_bands = explode(
            sequence(lit(0), col(f"{other_side}_bands") - 1)
        ).alias(f"{other_side}_band")
        return entries.select("shingle", side, hashed_band, replicated_bands)

    joined = assign_tiles(left, "x", "y").join(
        assign_tiles(right, "y", "x"), ["shingle", "x_band", "y_band"]
    )
    pair_columns = least("x.group", "y.group").alias("first"), greatest(
        "x.group", "y.group"
    ).alias("second")
    return (
        joined.filter(condition & _size_and_position_filter(similarity))
        .select(*pair_columns)
        .distinct()
    )


def _expand_group_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    pairs = pairs.join(members.toDF("first", "x"), "first").join(
        members.toDF("second", "y"), "second"
    )
    return (
        pairs.selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        .filter("a < b")
        .distinct()
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep pairs that meet the threshold. ``b`` is often a pivot, so it is joined last to avoid shuffling its copies."""
    sets = sets.select("set_id", "size", "shared")
    lookups = [
        (sets.toDF(side, f"{side}_size", f"{side}_shared"), [side]) for side in "ab"
    ]
    pairs = lookup_join_all(
        materialize_aggregate(pairs), lookups, "inner", spread_by="a ^ b"
    )
    overlap = F.size(array_intersect("a_shared", "b_shared")).alias("overlap")
    pair_overlaps = materialize(
        pairs.select("a", "b", overlap, (col("a_size") + col("b_size")).alias("sizes"))
    )
    union_size = col("sizes") - col("overlap")
    links = pair_overlaps.filter(similarity.reached(col("overlap"), union_size))
    return links.select("a", "b", (col("overlap") / union_size).alias("similarity"))
