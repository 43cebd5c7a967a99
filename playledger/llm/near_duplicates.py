"""Near-duplicate document detection with MinHash LSH.

1. Deduplicate documents with identical shingle sets.
2. Group documents that share an LSH band into a candidate pool keyed by the band's smallest id.
3. Within each task, compare signatures and then full sets. Emit only enough edges to connect
   each group, without materializing all pairs.
4. Compute connected components with the large-star/small-star algorithm.

A pool too large for one task is split into tiles. Comparing within tiles connects nearly all
duplicates, and the few members that could still have a match are then compared with every tile.
"""

import hashlib
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from playledger.llm.arrays import Ragged, find_run_boundaries
from playledger.llm.components import find_connected_components
from playledger.llm.frames import Workspace, unambiguous_texts, lasting
from playledger.llm.minhash import MinHash, shingle_sets
from playledger.llm.tasks import map_blocks, map_groups
from playledger.operators.joins import join_balanced, quoted

# When sizing tiles, a document counts as one unit plus one per this many shingles.
SHINGLES_PER_SIZE_UNIT = 1_000


def near_duplicate_groups(
    documents: DataFrame,
    threshold_pct: int = 75,
    shingle_words: int = 5,
    tile_size: int = 1_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set holds its distinct
    shingles of ``shingle_words`` words, or a single shingle of all its words if it has fewer.
    Two documents match if their Jaccard similarity is at least ``threshold_pct`` percent. Each
    connected component is identified by its smallest id, and only that document is kept.

    Every match is verified on the full sets of 64-bit shingle hashes. The false negative rate is
    about two in a million for pairs exactly at the threshold, and far lower for more similar pairs.
    ``tile_size`` bounds how many documents a task compares at once and does not limit the search.

    Null or blank texts have an empty set and no matches. Duplicate rows produce one row. Rows whose
    id is null or shared by different texts cannot be uniquely identified and are omitted.
    """
    minhash = MinHash(threshold_pct)
    with Workspace(documents.sparkSession) as workspace:
        texts = unambiguous_texts(documents, workspace)
        schema = "doc_id long, n_shingles long, digest binary, bands array<long>"
        sketches = map_blocks(
            texts, partial(_compute_sketches, minhash, shingle_words), schema
        )
        sketches = workspace.save(sketches)
        canonical = sketches.where("n_shingles > 0").groupBy("digest")
        canonical = workspace.save(canonical.agg(F.min("doc_id").alias("node")))
        deduplicated = sketches.join(
            canonical.selectExpr("node AS doc_id"), "doc_id", "left_semi"
        )

        members = _build_candidate_pools(deduplicated, tile_size, workspace)
        # Use a sort-merge join: candidates grow with the corpus, so are not worth broadcasting.
        candidates = texts.join(
            members.select("doc_id").hint("merge"), "doc_id", "left_semi"
        )
        schema = "doc_id long, shingles array<long>"
        sets = workspace.save(
            map_blocks(
                candidates, partial(_compute_shingle_sets, shingle_words), schema
            )
        )
        roots = _find_components(members, sets, minhash, tile_size, workspace)

        doc_nodes = sketches.select("doc_id", "n_shingles", "digest")
        doc_nodes = workspace.save(
            join_balanced(doc_nodes, canonical, "digest", "left").drop("digest")
        )
        grouped = join_balanced(doc_nodes, roots, "node", "left").selectExpr(
            "doc_id", "n_shingles", "coalesce(root, node, doc_id) AS component_id"
        )
        return lasting(grouped).withColumn("kept", expr("doc_id = component_id"))


def drop_near_duplicates(
    documents: DataFrame, threshold_pct: int = 75, shingle_words: int = 5
) -> DataFrame:
    """Drop the duplicates found by ``near_duplicate_groups``, leaving other documents unchanged.

    Rows with the same non-null id and text are deduplicated. All other ungrouped rows are kept.
    """
    groups = near_duplicate_groups(documents, threshold_pct, shingle_words)
    ids = documents.select("doc_id").where("doc_id IS NOT NULL")
    if not ids.groupBy("doc_id").count().where("count > 1").isEmpty():
        docs_with_id = documents.where("doc_id IS NOT NULL").dropDuplicates(
            ["doc_id", "text"]
        )
        documents = docs_with_id.unionByName(documents.where("doc_id IS NULL"))
    duplicate_ids = lasting(groups.where("NOT kept").select("doc_id"))
    deduplicated = join_balanced(documents, duplicate_ids, "doc_id", "left_anti")
    return deduplicated.select(*map(quoted, documents.columns))


def _build_candidate_pools(
    sketches: DataFrame, tile_size: int, workspace: Workspace
) -> DataFrame:
    """Return the members of each candidate pool, with the number of ``tiles`` the pool needs.

    Near-duplicates share many bands, so pooling the bands avoids comparing them once per band.
    """
    bands = workspace.save(sketches.select("doc_id", "bands"))
    bands = bands.select("doc_id", explode("bands").alias("band"))
    buckets = bands.groupBy("band").agg(
        F.min("doc_id").alias("pool"), count("*").alias("size")
    )
    shared_buckets = workspace.save(buckets.where("size > 1").drop("size"))
    members = (
        join_balanced(bands, shared_buckets, "band").select("pool", "doc_id").distinct()
    )
    members = workspace.save(
        members.join(sketches.select("doc_id", "n_shingles"), "doc_id")
    )
    tile_counts = workspace.save(
        members.groupBy("pool").agg(_tile_count(tile_size).alias("tiles"))
    )
    return workspace.save(join_balanced(members, tile_counts, "pool"))


def _find_components(
    members: DataFrame,
    sets: DataFrame,
    minhash: MinHash,
    tile_size: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the component ``root`` of every ``node`` that is connected to a smaller id."""

    def find_edges(assignments: DataFrame) -> DataFrame:
        keyed = assignments.select(
            xxhash64("pool", "table").alias("table"), "doc_id", "label"
        )
        compare = partial(_compare_candidates, minhash)
        return map_groups(
            keyed.join(sets, "doc_id"), "table", compare, "node long, root long"
        )

    # Hash-partition large pools with two different seeds so that their tiles overlap.
    tile_ids = array_distinct(
        array(_tile_id("tiles", seed=0), _tile_id("tiles", seed=1))
    )
    assignments = members.withColumn("table", explode(tile_ids)).withColumn(
        "label", col("doc_id")
    )
    roots = find_connected_components(find_edges(assignments), workspace)

    tiled = members.where("tiles > 1")
    if tiled.isEmpty():
        return roots
    assignments = _assign_remaining_comparisons(
        tiled, sets, roots, minhash.percent, tile_size, workspace
    )
    return find_connected_components(
        roots.unionByName(find_edges(assignments)), workspace
    )


def _assign_remaining_comparisons(
    members: DataFrame,
    sets: DataFrame,
    roots: DataFrame,
    threshold_pct: int,
    tile_size: int,
    workspace: Workspace,
) -> DataFrame:
    """Assign groups that compare members outside a pool's largest component with the whole pool."""
    labels = roots.selectExpr("node AS doc_id", "root")
    members = workspace.save(
        _prune_candidates(members, sets, threshold_pct, workspace)
        .join(labels, "doc_id", "left")
        .selectExpr("pool", "doc_id", "n_shingles", "coalesce(root, doc_id) AS label")
    )
    components = members.groupBy("pool", "label").agg(
        _total_size_units().alias("places")
    )
    unmerged_size = F.sum("places") - F.max("places")
    pools = components.groupBy("pool").agg(
        F.max(struct("places", "label"))["label"].alias("main"),
        ceil(F.sum("places") / tile_size).alias("tiles"),
        ceil(unmerged_size / tile_size).alias("stray_tiles"),
    )
    members = join_balanced(
        members, workspace.save(pools.where("stray_tiles > 0")), "pool"
    )

    def explode_tile_ids(tile_count_col: str) -> Column:
        return explode(sequence(lit(0), col(tile_count_col) - 1))

    unmerged = members.where("label != main").withColumn(
        "column", explode_tile_ids("tiles")
    )
    unmerged = unmerged.withColumn("row", _tile_id("stray_tiles", seed=2))
    all_members = members.withColumn("row", explode_tile_ids("stray_tiles"))
    all_members = all_members.withColumn("column", _tile_id("tiles", seed=3))
    return unmerged.unionByName(all_members).withColumn(
        "table", struct("row", "column")
    )


def _prune_candidates(
    members: DataFrame, sets: DataFrame, threshold_pct: int, workspace: Workspace
) -> DataFrame:
    """Drop members that have too many unshared shingles to reach the similarity threshold.

    This never drops a true match, and it empties pools of documents that share only boilerplate.
    """
    unshared_counts = (
        sets.join(members.select("doc_id"), "doc_id", "left_semi")
        .select("doc_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
        .where("holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("private"))
    )
    min_sizes = workspace.save(
        members.groupBy("pool").agg(F.min("n_shingles").alias("smallest"))
    )
    max_overlap = col("n_shingles") - col("private")
    min_union = col("private") + greatest(max_overlap, "smallest")
    enriched = join_balanced(members, min_sizes, "pool").join(
        unshared_counts, "doc_id", "left"
    )
    return enriched.fillna({"private": 0}).where(
        100 * max_overlap >= threshold_pct * min_union
    )


def _total_size_units() -> Column:
    return F.sum(expr(f"1 + n_shingles div {SHINGLES_PER_SIZE_UNIT}"))


def _tile_count(tile_size: int) -> Column:
    return ceil(_total_size_units() / tile_size)


def _tile_id(tile_count_col: str, seed: int) -> Column:
    return pmod(xxhash64("pool", "doc_id", lit(seed)), tile_count_col)


def _compute_sketches(
    minhash: MinHash, shingle_words: int, block: pa.RecordBatch
) -> dict:
    sets = shingle_sets(block["text"], shingle_words)
    non_empty = sets.lengths > 0
    signatures = minhash.signatures(
        Ragged.with_lengths(sets.values, sets.lengths[non_empty])
    )
    bands = Ragged.with_lengths(
        minhash.band_keys(signatures).ravel(), non_empty * minhash.bands
    )
    return {
        "doc_id": block["doc_id"],
        "n_shingles": sets.lengths,
        "digest": [hashlib.sha256(sets[i]).digest() for i in range(len(sets))],
        "bands": bands.to_lists(),
    }


def _compute_shingle_sets(shingle_words: int, block: pa.RecordBatch) -> dict:
    sets = shingle_sets(block["text"], shingle_words)
    return {"doc_id": block["doc_id"], "shingles": sets.to_lists()}


def _compare_candidates(minhash: MinHash, block: pa.RecordBatch) -> dict:
    """Return edges between the labels that merge within each comparison group (``table``)."""
    sets = Ragged.of_lists(block["shingles"])
    signatures = minhash.signatures(sets)
    keys = block["table"].to_numpy()
    labels = block["label"].to_numpy()
    merged = labels.copy()
    for first, last in zip(
        *find_run_boundaries(keys[1:] == keys[:-1], len(keys)), strict=True
    ):
        rows = slice(first, last + 1)
        bounds = sets.bounds[first : last + 2]
        group_sets = Ragged(sets.values[bounds[0] : bounds[-1]], bounds - bounds[0])
        merged[rows] = minhash.merge_similar(group_sets, signatures[rows], labels[rows])
    return {"node": labels[merged != labels], "root": merged[merged != labels]}
