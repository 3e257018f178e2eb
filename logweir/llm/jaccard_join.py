"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Documents with identical sets are deduplicated, with the smallest id as their representative.
2. Each set is sorted in a global order, rarest first. Two sets can only be similar if their
   *prefixes* overlap, where a prefix is all but the last ``threshold`` fraction of a set (Chaudhuri
   et al., 2006). Most documents have only unique shingles in their prefix and are pruned here.
3. The remaining sets are partitioned into bounded blocks, and each is also sent as a probe to the
   later blocks that its prefix overlaps. This spreads a large near-duplicate group over many tasks.
4. Each block is indexed in a `PrefixTree`, which is searched with its own sets and its probes.
5. Each task returns per-set link counts and a spanning forest, never the matching pairs.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    element_at,
    explode,
    floor,
    inline,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from logweir.llm.batches import lengths_to_offsets, find_run_starts
from logweir.llm.components import connected_components
from logweir.llm.prefix_tree import PrefixTree, WeightedSets
from logweir.llm.shingles import ShingleSets
from logweir.operators.basics import union_all
from logweir.operators.joins import skew_safe_join
from logweir.operators.ordered import group_ordered, running_sum
from logweir.sources.intermediate import materialize

# Fixed overhead added to each set's element count when sizing blocks.
_SET_OVERHEAD = 256


def near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, block_size: int = 2**18
) -> DataFrame:
    """Link documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Returns one row per ``doc_id``: ``n_shingles``, ``component_id`` (the smallest id in its
    connected component) and ``n_links`` (the number of other documents it is linked to).
    Texts that are null or have no words are never linked. Rows with the same ``doc_id`` are
    deduplicated to the maximum ``text``, rows with a null ``doc_id`` are dropped, and other
    columns are ignored. Shingles are compared by 64-bit hashes; see `shingle_hashes`.

    Args:
        block_size: Approximate number of elements per prefix tree and per batch of probes.
    """
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    if not 0 < min_similarity <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    sets = ShingleSets(_deduplicate_by_id(docs), width)
    members = materialize(_with_representatives(sets.sizes))
    representatives = members.filter(col("doc_id") == col("set_id")).drop("set_id")
    blocks = _assign_blocks(
        _ordered_sets(sets.elements(), representatives, min_similarity), block_size
    )

    def join_block(rows: pa.Table) -> pa.Table:
        return _join_block(rows, min_similarity)

    edges = materialize(
        _group_block_pairs(blocks, block_size).applyInArrow(
            join_block, "a bigint, b bigint, links bigint"
        )
    )
    components = connected_components(edges).toDF("set_id", "component")
    link_counts = edges.groupBy(col("a").alias("set_id")).agg(
        F.sum("links").alias("links")
    )
    linked_sets = materialize(link_counts.join(components, "set_id", "left"))
    return skew_safe_join(
        members, linked_sets, ["set_id"], spread_by="doc_id", how="left"
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("component", "set_id").alias("component_id"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    For a duplicate ``doc_id``, one row with the maximum ``text`` is kept. Null ids are all kept.
    """
    components = near_duplicates(docs, threshold, width)
    duplicates = materialize(
        components.filter(col("doc_id") != col("component_id")).select("doc_id")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    deduped = skew_safe_join(
        rows, duplicates, ["doc_id"], spread_by="row.text", how="left_anti"
    )
    if _has_duplicate_ids(docs):
        has_id = col("doc_id").isNotNull()
        max_row = max_by("row", struct("row.text", to_json("row"))).alias("row")
        deduped = union_all(
            deduped.filter(has_id).groupBy("doc_id").agg(max_row),
            deduped.filter(~has_id),
        )
    return deduped.select("row.*")


def _has_duplicate_ids(docs: DataFrame) -> bool:
    n_ids, n_distinct_ids = docs.select(
        count("doc_id"), count_distinct("doc_id")
    ).first()
    return n_ids > n_distinct_ids


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    text = coalesce("text", lit("")).cast("binary").alias("text")
    texts = docs.select(col("doc_id").cast("bigint"), text).filter(
        col("doc_id").isNotNull()
    )
    if _has_duplicate_ids(texts):
        return texts.groupBy("doc_id").agg(F.max("text").alias("text"))
    return texts


def _with_representatives(sizes: DataFrame) -> DataFrame:
    """Add the smallest id (``set_id``) and count (``copies``) of the documents with the same set."""
    duplicate_sets = materialize(
        sizes.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("set_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return skew_safe_join(
        sizes, duplicate_sets, ["digest"], spread_by="doc_id", how="left"
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("set_id", "doc_id").alias("set_id"),
        coalesce("copies", lit(1)).alias("copies"),
    )


def _ordered_sets(
    elements: DataFrame, representatives: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return the sorted sets whose prefix has shared elements, with their count as ``prefix``."""
    sorted_sets = elements.groupBy("doc_id").agg(
        sort_array(collect_list(struct("docs", "signature", "weight"))).alias(
            "elements"
        ),
        F.sum("weight").alias("shared"),
    )

    def meets_threshold(weight: Column) -> Column:
        return (
            weight * min_similarity.denominator
            >= col("n_shingles") * min_similarity.numerator
        )

    def extend_prefix(acc: Column, element: Column) -> Column:
        length = acc["length"] + meets_threshold(acc["left"]).cast("int")
        return struct(
            (acc["left"] - element["weight"]).alias("left"), length.alias("length")
        )

    initial = struct(col("shared").alias("left"), lit(0).alias("length"))
    candidates = sorted_sets.join(representatives, "doc_id").filter(
        meets_threshold(col("shared"))
    )
    prefix_length = aggregate("elements", initial, extend_prefix)["length"]
    return materialize(candidates.withColumn("prefix", prefix_length).drop("shared"))


def _assign_blocks(sets: DataFrame, block_size: int) -> DataFrame:
    """Assign sets to blocks in order of their last prefix element, which co-locates similar sets."""
    prefix_end = element_at("elements", col("prefix"))
    sets = sets.withColumns(
        {"end": prefix_end, "load": size("elements") + _SET_OVERHEAD}
    )
    preceding_load = running_sum(col("load"), inclusive=False)
    with_offsets = (
        group_ordered(sets, [], ["end", "doc_id"], wide=True)
        .add(before=preceding_load)
        .rows()
    )
    block_id = floor(col("before") / block_size)
    return materialize(with_offsets.withColumn("block", block_id).drop("end", "before"))


def _group_block_pairs(blocks: DataFrame, block_size: int) -> GroupedData:
    """Group each block's sets with each batch of its probes. Batch 0 is the block's self-join."""
    prefixes = blocks.select(
        "doc_id", "load", "block", inline(F.slice("elements", 1, col("prefix")))
    ).select("doc_id", "load", "block", "signature")
    target_blocks = prefixes.select("signature", col("block").alias("host")).distinct()
    probe_targets = materialize(
        skew_safe_join(prefixes, target_blocks, ["signature"], spread_by="doc_id")
        .filter(col("host") > col("block"))
        .select("doc_id", "load", "host")
        .distinct()
    )
    batch_counts = probe_targets.groupBy("host").agg(
        ceil(F.sum("load") / block_size).alias("batches")
    )
    batch_counts = materialize(batch_counts)
    columns = ["doc_id", "n_shingles", "copies", "elements"]

    batch_id = (pmod(xxhash64("doc_id"), "batches") + 1).alias("batch")
    routes = skew_safe_join(
        probe_targets, batch_counts, ["host"], spread_by="doc_id"
    ).select("doc_id", "host", batch_id)
    probe_side = routes.join(blocks.select(*columns), "doc_id").withColumn(
        "at_home", lit(False)
    )

    all_batch_ids = explode(sequence(lit(0), coalesce("batches", lit(0)))).alias(
        "batch"
    )
    block_sets = skew_safe_join(
        blocks.withColumnRenamed("block", "host"),
        batch_counts,
        ["host"],
        "doc_id",
        "left",
    )
    build_side = block_sets.select(
        *columns, "host", all_batch_ids, lit(True).alias("at_home")
    )
    # These rows cost far more to join than to shuffle, so partitions must not be coalesced by size.
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = union_all(build_side, probe_side).repartition(n_partitions, "host", "batch")
    return rows.groupBy("host", "batch")


def _join_block(rows: pa.Table, min_similarity: Fraction) -> pa.Table:
    """Return each linked set ``a``, its local component's smallest id ``b`` and its local ``links``."""
    rows = rows.sort_by([("at_home", "descending")]).combine_chunks()
    ids = rows["doc_id"].to_numpy()
    copies = rows["copies"].to_numpy()
    n_build_rows = int(rows["at_home"].to_numpy().sum())
    is_self_join = rows["batch"][0].as_py() == 0
    probe_start = 0 if is_self_join else n_build_rows

    sets, weights = _encode_sets(rows)
    tree = PrefixTree(_slice_sets(sets, 0, n_build_rows), weights)
    link_counts = np.zeros(len(ids), np.int64)
    component_ids = ids.copy()
    for build_index, probes in tree.similar(
        _slice_sets(sets, probe_start, len(ids)), min_similarity
    ):
        matches = probes[probes > build_index] if is_self_join else probes + probe_start
        if len(matches):
            link_counts[build_index] += copies[matches].sum()
            link_counts[matches] += copies[build_index]
            if (component_ids[matches] != component_ids[build_index]).any():
                merged_ids = np.append(
                    component_ids[matches], component_ids[build_index]
                )
                component_ids[np.isin(component_ids, merged_ids)] = merged_ids.min()
    return pa.table({"a": ids, "b": component_ids, "links": link_counts}).filter(
        link_counts > 0
    )


def _encode_sets(rows: pa.Table) -> tuple[WeightedSets, np.ndarray]:
    """Encode elements as integer ids in the global order. Return the sets and each id's weight."""
    element_lists = rows["elements"].chunk(0)
    doc_counts, signatures, weights = (
        field.to_numpy() for field in element_lists.flatten().flatten()
    )
    order = np.lexsort((weights, signatures, doc_counts))
    run_starts = find_run_starts(doc_counts[order], signatures[order], weights[order])
    element_ids = np.empty(len(order), np.int64)
    element_ids[order] = np.repeat(
        np.arange(len(run_starts)), np.diff(run_starts, append=len(order))
    )
    offsets = lengths_to_offsets(element_lists.value_lengths().to_numpy())
    return (
        WeightedSets(element_ids, offsets, rows["n_shingles"].to_numpy()),
        weights[order[run_starts]],
    )


def _slice_sets(sets: WeightedSets, start: int, stop: int) -> WeightedSets:
    offsets = sets.offsets[start : stop + 1]
    elements = sets.elements[offsets[0] : offsets[-1]]
    return WeightedSets(elements, offsets - offsets[0], sets.sizes[start:stop])
