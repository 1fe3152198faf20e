"""Near-duplicate clustering using MinHash LSH, Bayesian pruning and exact verification.

Buckets of any size are resolved without materializing all of their pairs:

1. Documents with identical shingle sets are linked, and only one representative is processed.
2. Each document is compared with one hub, the most central document in its buckets. This connects
   a large cluster of near duplicates in linear time.
3. Boilerplate shared by many distinct documents creates oversized buckets. In those, counting the
   shingles exclusive to each group gives an upper bound on a document's similarity to all other
   groups, which prunes most documents, again in linear time.
4. Documents generated from one template have no exclusive shingles. When it is cheaper, they are
   rebucketed by their rarest shingles (prefix filtering), one of which near duplicates must share.
5. Buckets that still contain multiple groups are split into tiles, and only cross-group pairs are
   compared. This finds all remaining edges, so bucket sizes are never capped.

Comparisons run in cells of bounded size, in two stages: screening on signatures, then verifying the
remaining documents on their full shingle sets. A cell emits only edges that merge two groups.

Null text is treated as empty, and long texts are not truncated. The threshold is inclusive. Columns
other than the id and the text are ignored, and empty input produces empty output.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    mode,
    pmod,
    posexplode,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from assaylens.llm.arrays import (
    sizes_to_bounds,
    slice_by_weight,
    run_bounds,
    expand_runs,
)
from assaylens.llm.minhash import MinHash
from assaylens.llm.texts import select_id_and_text, sanitize_text, rebatch_by_group
from assaylens.operators.bloom import might_occur_in
from assaylens.operators.components import connected_components
from assaylens.operators.joins import (
    drop_matching,
    flag_matching,
    join_nulls_alike,
    keep_matching,
    skew_join,
)
from assaylens.operators.rows import top_n_per_key
from assaylens.storage import materialize, materialized

_CELL_KEY = ["bucket", "low_tile", "high_tile"]
# A document counts as one row toward the tile size, plus one per this many shingles.
_SHINGLES_PER_CELL_ROW = 2000
_PAIRS_PER_BATCH = 20_000
# Rows with the same `camp` need no comparison. It holds the group id, or this for passive members.
_PASSIVE_GROUP_ID = -(2**63)


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_size: int = 400,
) -> DataFrame:
    """Return the id, `n_shingles`, `component_id` and `kept` flag for each input row.

    A component contains directly or transitively linked documents. Its id is the lowest document
    id, and that document is kept. Texts without words are never linked. Neither are rows with a
    null id, which are kept and have no component. Rows sharing an id count as one document, linked
    if any of its texts matches. `tile_size` bounds task memory and does not affect the result.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    sketched = texts.select("id", minhash.sketch("text").alias("sketch")).select(
        "id", "sketch.*"
    )
    with materialized(sketched) as sketches:
        components = _find_components(texts, sketches, minhash, tile_size)
        shingle_counts = materialize(sketches.select("id", "n_shingles"))
    return skew_join(shingle_counts, components, ["id"], "left").select(
        col("id").alias(id_col),
        "n_shingles",
        coalesce("component", "id").alias("component_id"),
        isnull("component").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, with all their columns.

    Duplicate ids are reduced to the row whose text sorts first (nulls first), with ties broken by
    the lowest hash of the other columns. Only rows that might be dropped are shuffled, so `docs` is
    scanned several times and must be deterministic.
    """
    by_id = find_near_duplicates(docs, minhash, id_col, text_col).groupBy(
        col(id_col).alias("id")
    )
    id_stats = by_id.agg(bool_and("kept").alias("kept"), count("*").alias("n_rows"))
    affected_ids = materialize(id_stats.filter("NOT kept OR n_rows > 1"))

    rows = docs.select(col(id_col).cast("long").alias("id"), struct("*").alias("row"))
    maybe_affected = isnotnull("id") & might_occur_in(affected_ids, ["id"])
    order = [col("row")[text_col], xxhash64(to_json(col("row").dropFields(text_col)))]
    deduplicated = top_n_per_key(rows.filter(maybe_affected), ["id"], order, 1, "place")
    retained = deduplicated.join(
        affected_ids.filter("NOT kept").hint("shuffle_hash"), "id", "left_anti"
    )
    return rows.filter(~maybe_affected).select("row.*").union(retained.select("row.*"))


def _find_components(
    texts: DataFrame, sketches: DataFrame, minhash: MinHash, tile_size: int
) -> DataFrame:
    """Map `id` to `component` for each document connected to a lower id."""
    eligible = sketches.filter(isnotnull("id") & (col("n_shingles") > 0))
    duplicates = materialize(_find_identical_shingle_sets(eligible))
    representatives = eligible.join(
        duplicates.hint("shuffle_hash"), ["id", "set_hash"], "left_anti"
    )
    members = materialize(_get_shared_bucket_members(representatives, minhash))

    # The join hints prevent broadcasting tables that grow with the corpus.
    candidate_ids = materialize(members.select("id").distinct())
    prefiltered = texts.filter(might_occur_in(candidate_ids, ["id"]))
    candidate_texts = skew_join(
        prefiltered, candidate_ids.hint("shuffle_hash"), ["id"], "left_semi"
    ).distinct()
    sketched = candidate_texts.withColumns(
        {"text": sanitize_text("text"), "sketch": minhash.sketch("text")}
    )
    sketched = sketched.select("id", "text", "sketch.n_shingles", "sketch.signature")
    with materialized(sketched) as candidates:
        hub_edges = _links_in(_build_hub_cells(members), candidates, minhash)
        groups = connected_components(hub_edges, "id", "other").toDF("id", "group")
        cells = _build_cross_group_cells(
            members, candidates, groups, minhash, tile_size
        )
        edges = (
            _links_in(cells, candidates, minhash)
            .union(groups)
            .union(duplicates.drop("set_hash"))
        )
        return connected_components(edges, "id", "other").toDF("id", "component")


def _find_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return `set_hash`, `id` and `original` (the lowest id) for each duplicate shingle set."""
    set_hashes = sketches.select("set_hash", "id")
    shared_sets = (
        set_hashes.groupBy("set_hash")
        .agg(F.min("id").alias("original"), F.max("id").alias("last"))
        .filter(col("original") < col("last"))
    )
    matched = skew_join(set_hashes, shared_sets.drop("last"), ["set_hash"])
    return matched.filter(col("id") > col("original"))


def _get_shared_bucket_members(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return `id`, `band`, `bucket` and `bucket_size` for members of non-singleton buckets."""
    buckets = posexplode(minhash.buckets("signature")).alias("band", "bucket")
    banded = sketches.select("id", buckets)
    sizes = banded.groupBy("bucket").agg(count("*").alias("bucket_size"))
    return join_nulls_alike(
        banded, sizes.filter("bucket_size > 1").hint("shuffle_hash"), ["bucket"]
    )


def _build_hub_cells(members: DataFrame) -> DataFrame:
    """Build a cell pairing each document with the hub it shares the most buckets with.

    A bucket's hub is the member with the largest total bucket size, typically the source document.
    """
    centrality = F.sum("bucket_size").over(Window.partitionBy("id"))
    hubs = (
        members.withColumn("pull", centrality)
        .groupBy("bucket")
        .agg(min_by("id", struct(-col("pull"), "id")).alias("hub"))
    )
    pairs = (
        skew_join(members, hubs, ["bucket"])
        .filter(col("id") != col("hub"))
        .groupBy("id")
        .agg(mode("hub", deterministic=True).alias("hub"))
    )
    # Hub cells have no band and use the document id as their bucket key.
    cells = pairs.select(
        col("id").alias("bucket"), explode(array("id", "hub")).alias("id")
    )
    layout = {"band": lit(-1), "low_tile": lit(0), "high_tile": lit(0)}
    return cells.withColumns({**layout, "group": col("id"), "side": col("id")})


def _plan_tile_layouts(labelled: DataFrame, tile_size: int) -> DataFrame:
    """Compute the number of mixed and dedicated tiles for buckets with multiple `camp` values.

    The largest `camp` in a large bucket gets dedicated tiles, which need no mutual comparison.
    """
    total, largest = F.sum("places"), F.max("places")
    return materialize(
        labelled.groupBy("bucket", "camp")
        .agg(F.sum("places").alias("places"))
        .groupBy("bucket")
        .agg(
            total.alias("all_places"),
            max_by("camp", struct("places", "camp")).alias("largest_camp"),
            ceil((total - largest) / tile_size).alias("n_mixed"),
            when(total > tile_size, ceil(largest / tile_size))
            .otherwise(0)
            .alias("n_apart"),
        )
        .filter("n_mixed > 0")
    )


def _estimate_cell_rows(layouts: DataFrame) -> int:
    """Estimate the total weighted row count across all cells of these buckets."""
    return layouts.agg(zeroifnull(F.sum(col("all_places") * col("n_mixed")))).first()[0]


def _get_member_shingles(
    labelled: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return member shingles with their frequency (`n_holders`) and a single-group flag (`own`)."""
    docs = labelled.select("id", "group").distinct()
    texts = candidates.withColumn("version", xxhash64("text")).join(docs, "id")
    shingle = explode_outer(minhash.shingles("text")).alias("shingle")
    shingles = texts.select("id", "version", "group", shingle)
    is_exclusive = (F.min("group") == F.max("group")).alias("own")
    shingle_stats = shingles.groupBy("shingle").agg(
        is_exclusive, count("*").alias("n_holders")
    )
    return join_nulls_alike(shingles, shingle_stats.hint("shuffle_hash"), ["shingle"])


def _prune_unmatchable_members(
    labelled: DataFrame, others: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return `others` plus the members that could still match another group in their bucket.

    A shingle is exclusive if it occurs in only one group of `labelled`. If a document has n
    shingles, u of them exclusive, and another has v exclusive shingles, their similarity is at most
    (n - u) / (n + v).
    """
    counts = (
        _get_member_shingles(labelled, candidates, minhash)
        .groupBy("id", "version")
        .agg(count("*").alias("n_all"), count_if("own").alias("n_own"))
    )
    with_counts = materialize(labelled.join(counts, "id"))
    min_exclusive = with_counts.groupBy("bucket").agg(
        F.min("n_own").alias("fewest_own")
    )
    max_overlap = col("n_all") - col("n_own")
    min_union = col("n_all") + col("fewest_own")
    with_bounds = skew_join(with_counts, min_exclusive, ["bucket"])
    matchable = with_bounds.filter(minhash.reached(max_overlap, min_union))
    return others.union(matchable.select(others.columns))


def _rebucket_by_prefix_filter(
    labelled: DataFrame, others: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return `others` plus the members rebucketed by the prefix filter of Xiao et al. (2008).

    Suppose the rarest shingle two documents share is preceded by k of one document's n shingles.
    Their similarity is then at most (n - k) / n, or (n - k) / (n + k) if that document is the
    smaller. If only the first bound reaches the threshold, the document is passive in the shingle's
    bucket: it need not be compared with other passive members. This covers all pairs in `labelled`,
    so those documents are also marked passive wherever they appear in `others`.
    """
    doc_window = Window.partitionBy("id", "version")
    n_all = col("n_all")
    n_before = col("n_before")
    rank = F.rank().over(doc_window.orderBy("n_holders", "shingle"))
    is_active = minhash.reached(n_all - n_before, n_all + n_before)
    members = materialize(
        _get_member_shingles(labelled, candidates, minhash)
        .withColumns(
            {"n_all": count("*").over(doc_window), "n_before": rank.cast("long") - 1}
        )
        .filter(~col("own") & minhash.reached(n_all - n_before, n_all))
        .select(col("shingle").alias("bucket"), "id", is_active.alias("leads"))
    )
    # Deduplicate buckets by membership, since shingles of one phrase usually have the same members.
    checksums = [
        F.sum(xxhash64(lit(seed), "id", "leads").cast("decimal(28, 0)"))
        for seed in range(2)
    ]
    distinct_buckets = (
        members.groupBy("bucket")
        .agg(struct(*checksums).alias("digest"), bool_or("leads").alias("led"))
        .filter("led")
        .groupBy("digest")
        .agg(F.min("bucket").alias("bucket"))
    )
    labels = labelled.groupBy("id", "group").agg(F.max("places").alias("places"))
    comparison_group = when(col("leads"), col("group")).otherwise(_PASSIVE_GROUP_ID)
    retained = keep_matching(members, distinct_buckets, ["bucket"]).join(labels, "id")
    rebucketed = retained.withColumns(
        {"band": lit(-1), "camp": comparison_group}
    ).select(others.columns)
    comparison_group = when(col("settled"), _PASSIVE_GROUP_ID).otherwise(col("camp"))
    others = flag_matching(others, labelled, ["id"], "settled").withColumn(
        "camp", comparison_group
    )
    return others.drop("settled").unionByName(rebucketed)


def _build_cross_group_cells(
    members: DataFrame,
    candidates: DataFrame,
    groups: DataFrame,
    minhash: MinHash,
    tile_size: int,
) -> DataFrame:
    """Build the cells (single tiles or tile pairs) that compare different groups in each bucket."""
    group = coalesce("group", "id")
    weight = 1 + floor(col("n_shingles") / _SHINGLES_PER_CELL_ROW)
    labels = candidates.join(groups, "id", "left").select(
        "id", group.alias("group"), group.alias("camp"), weight.alias("places")
    )
    labelled = materialize(members.drop("bucket_size").join(labels, "id"))
    layouts = _plan_tile_layouts(labelled, tile_size)
    for strategy in (_prune_unmatchable_members, _rebucket_by_prefix_filter):
        if (oversized := layouts.filter("n_mixed > 1")).isEmpty():
            break
        splits = (
            filter_fn(labelled, oversized, ["bucket"])
            for filter_fn in (keep_matching, drop_matching)
        )
        reduced = materialize(strategy(*splits, candidates, minhash))
        if _estimate_cell_rows(
            new_layouts := _plan_tile_layouts(reduced, tile_size)
        ) < _estimate_cell_rows(layouts):
            labelled, layouts = reduced, new_layouts

    n_mixed = col("n_mixed")
    n_dedicated = col("n_apart")
    id_hash = xxhash64("id")
    is_dedicated = (col("camp") == col("largest_camp")) & (n_dedicated > 0)
    tile = when(is_dedicated, n_mixed + pmod(id_hash, n_dedicated)).otherwise(
        pmod(id_hash, n_mixed)
    )
    n_paired_tiles = when(is_dedicated, n_mixed).otherwise(n_mixed + n_dedicated)
    side = when(col("tile") == col("met"), col("camp")).otherwise(col("tile"))
    return (
        skew_join(labelled, layouts, ["bucket"])
        .select(
            "*",
            tile.alias("tile"),
            explode(sequence(lit(0), n_paired_tiles - 1)).alias("met"),
        )
        .withColumns(
            {"low_tile": least("tile", "met"), "high_tile": greatest("tile", "met")}
        )
        .select(*_CELL_KEY, "band", "id", "group", side.alias("side"))
    )


def _links_in(cells: DataFrame, candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Return enough (`id`, `other`) edges to connect near duplicates across each cell's sides."""
    with_signatures = skew_join(cells, candidates.drop("text").hint("merge"), ["id"])
    schema = with_signatures.select(
        *_CELL_KEY, "id", "group", array("id").alias("partners")
    ).schema
    screened = (
        with_signatures.repartition(*_CELL_KEY)
        .sortWithinPartitions(*_CELL_KEY, "side", "id")
        .mapInArrow(
            lambda batches: _screen_candidate_pairs(batches, minhash),
            schema.toNullable(),
        )
    )
    return (
        skew_join(screened, candidates.select("id", "text").hint("merge"), ["id"])
        .repartition(*_CELL_KEY)
        .sortWithinPartitions(*_CELL_KEY, "id")
        .mapInArrow(
            lambda batches: _verify_candidate_pairs(batches, minhash),
            "id long, other long",
        )
    )


def _screen_candidate_pairs(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    """Yield rows in pairs that pass screening. A pair's first row lists the other in `partners`."""
    for rows, cells in rebatch_by_group(batches, _CELL_KEY):
        column_names = "id", "group", "side", "band", "n_shingles"
        ids, groups, sides, bands, sizes = (
            rows[name].to_numpy() for name in column_names
        )
        signatures = minhash.matrix(rows["signature"])
        cell_ends = cells[1:].repeat(np.diff(cells))
        side_bounds = run_bounds(cell_ends, sides)
        side_ends = side_bounds[1:].repeat(np.diff(side_bounds))

        pair_batches = []
        for row_slice in slice_by_weight(cell_ends - side_ends, _PAIRS_PER_BATCH):
            row, offset = expand_runs(cell_ends[row_slice] - side_ends[row_slice])
            pairs = np.stack(
                [row_slice.start + row, side_ends[row_slice][row] + offset]
            )
            pairs = minhash.plausible(
                pairs[:, groups[pairs[0]] != groups[pairs[1]]], sizes, signatures
            )
            # A pair that shares multiple buckets is handled only in the first one.
            pair_batches.append(
                pairs[
                    :, minhash.first_shared_band(pairs, signatures) >= bands[pairs[0]]
                ]
            )
        first, second = np.concatenate(pair_batches, axis=1)

        list_offsets = sizes_to_bounds(np.bincount(first, minlength=len(rows)))
        partners = pa.ListArray.from_arrays(list_offsets, ids[second])
        with_partners = rows.select([*_CELL_KEY, "id", "group"]).append_column(
            "partners", partners
        )
        yield with_partners.take(np.union1d(first, second))


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for rows, cells in rebatch_by_group(batches, _CELL_KEY):
        cell_batches = (
            rows[start:end] for start, end in itertools.pairwise(cells.tolist())
        )
        edges = [
            edge
            for cell in cell_batches
            for edge in _find_spanning_edges(cell, minhash)
        ]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["id", "other"]
        )


def _find_spanning_edges(
    cell: pa.RecordBatch, minhash: MinHash
) -> Iterator[tuple[int, int]]:
    """Yield pairs with similar shingle sets, using union-find to skip already connected groups."""
    ids = cell["id"].to_pylist()
    groups = cell["group"].to_pylist()
    shingle_sets = minhash.shingle_sets(cell["text"])
    rows_by_id = {}
    parents = dict(zip(groups, groups))
    for row, doc_id in enumerate(ids):
        rows_by_id.setdefault(doc_id, []).append(row)

    def find_root(group: int) -> int:
        while parents[group] != group:
            parents[group] = parents[parents[group]]
            group = parents[group]
        return group

    for row, partners in enumerate(cell["partners"].to_pylist()):
        for other in itertools.chain.from_iterable(map(rows_by_id.get, partners)):
            root = find_root(groups[row])
            other_root = find_root(groups[other])
            if root != other_root and minhash.similar(
                shingle_sets[row], shingle_sets[other]
            ):
                parents[root] = other_root
                yield ids[row], ids[other]
