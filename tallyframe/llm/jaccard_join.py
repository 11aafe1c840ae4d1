"""An exact Jaccard self-join on word shingles, using prefix trees.

1. Identical texts are deduplicated, and each text's shingles are sorted in a global order, rarest first. Two similar
   sets must then share a shingle in their prefixes (Xiao et al., "Efficient Similarity Joins for Near Duplicate
   Detection", 2008). Most texts have only unique shingles in their prefix and are pruned.
2. Sets that share a prefix shingle are assigned to the cell of that shingle's hub, the most typical of those sets.
   Near duplicates share many shingles but few hubs, so each set is replicated to few cells.
3. Each task indexes one block of a cell in a prefix tree and queries it with a block of probes (`prefix_tree`).

Connected components do not require every pair. Each block of an oversized cell is first joined with itself and the
hub, which connects a cluster of near duplicates in linear time. Only members still outside the cell's largest
component then probe all blocks. No edge that could change a component is skipped.

Words are compared after ASCII lowercasing, and shingles by a 57-bit hash.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyframe.llm.arrays import Ragged
from tallyframe.llm.corpus import (
    KEY,
    sort_key_to_doc_id,
    key_columns,
    text_or_empty,
    unwrap_rows,
    working_tables,
    wrap_rows,
)
from tallyframe.llm.prefix_tree import TokenSets, find_similar_sets
from tallyframe.llm.shards import FrequencyLookup, map_with_frequencies
from tallyframe.llm.words import (
    SHINGLE_WIDTH,
    to_utf8_bytes,
    digest,
    text_digest,
    shingle_sets,
    sort_and_deduplicate,
)
from tallyframe.operators.graphs import connected_components
from tallyframe.operators.joins import lookup_join
from tallyframe.session import rows_per_task, shuffle_partitions
from tallyframe.storage.workspace import materialize

# A token packs the bit length of a shingle's frequency above its hash bits, so tokens sort rarest first.
HASH_BITS = 57
# A block holds `rows_per_task` tokens. This per-set overhead also limits the number of sets in a block.
TOKENS_PER_SET = 2048

SETS_SCHEMA = "id binary, place long, variant long, size long, tokens array<long>"
TILE_KEYS = ["cell", "line", "column"]


def near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.8, width: int = SHINGLE_WIDTH
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Two documents are connected if their sets of `width`-word shingles have a Jaccard similarity of at least
    `threshold`. `representative_id` is the smallest id with identical text, as used in `find_similar_pairs`.

    A text shorter than `width` words is a single shingle. Null texts and texts without words never match, and texts
    are never truncated. Duplicate rows get the same result. Null ids sort last, so `component_id` is null only if
    no member has an id. Other columns are ignored. Empty input produces an empty result.
    """
    ids = sort_key_to_doc_id(col("leader.place")).alias(
        "component_id"
    ), sort_key_to_doc_id(col("first_copy")).alias("representative_id")
    return _with_representatives(docs, threshold, width).select(
        "doc_id", col("size").alias("n_shingles"), *ids
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = SHINGLE_WIDTH
) -> DataFrame:
    """Keep one row with the smallest id from each of the `near_duplicate_groups`, preserving all columns."""
    canonical_docs = _with_representatives(docs, threshold, width).where(
        col("leader") == struct(*KEY)
    )
    return unwrap_rows(
        wrap_rows(docs, *key_columns())
        .join(canonical_docs, KEY, "left_semi")
        .dropDuplicates(KEY)
    )


def find_similar_pairs(
    docs: DataFrame, threshold: float = 0.8, width: int = SHINGLE_WIDTH
) -> DataFrame:
    """Return `doc_id`, `other_id` and `similarity` for every pair of distinct texts that meets `threshold`.

    Identical texts are represented by their smallest id. The output is quadratic in the size of a near-duplicate
    group, so prefer `near_duplicate_groups` unless the individual pairs are needed.
    """
    ratio = _as_fraction(threshold)
    with working_tables(docs.sparkSession) as write_result:
        sets = _build_ordered_sets(docs, ratio, width)
        members = _assign_cells(sets, ratio).withColumns(
            {"label": col("id"), "probes": lit(True)}
        )
        schema = "pair binary, first long, second long, similarity double"
        pairs = _join_tiles(
            _grid_tiles(members), sets, partial(_all_edges, ratio), schema
        ).distinct()
        ids = sort_key_to_doc_id(col("first")).alias("doc_id"), sort_key_to_doc_id(
            col("second")
        ).alias("other_id")
        return write_result(pairs.select(*ids, "similarity"))


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def _with_representatives(docs: DataFrame, threshold: float, width: int) -> DataFrame:
    """Return each row's `doc_id`, `KEY`, set `size`, `first_copy` and `leader`, the minimum `KEY` in its component."""
    ratio = _as_fraction(threshold)
    doc_key = struct(*KEY)
    with working_tables(docs.sparkSession) as write_result:
        sets = _build_ordered_sets(docs, ratio, width)
        components = materialize(
            _label_components(sets, ratio).join(sets.select("id", *KEY), "id")
        )
        leaders = lookup_join(
            components,
            components.groupBy("label").agg(F.min(doc_key).alias("leader")),
            ["label"],
        )
        texts = sets.join(leaders.select("id", "leader"), "id", "left")
        texts = texts.withColumn("leader", coalesce("leader", doc_key))
        texts = texts.select("id", "size", col("place").alias("first_copy"), "leader")
        keyed_docs = materialize(
            docs.select(
                "doc_id", *key_columns(), text_digest(text_or_empty()).alias("id")
            )
        )
        leader = when(col("size") > 0, col("leader")).otherwise(doc_key)
        return write_result(
            lookup_join(keyed_docs, texts, ["id"])
            .withColumn("leader", leader)
            .drop("id")
        )


def _build_ordered_sets(docs: DataFrame, threshold: Fraction, width: int) -> DataFrame:
    """Build one `SETS_SCHEMA` row per distinct text.

    `tokens` holds only the tokens shared with other texts, and is empty if there are too few to meet `threshold`.
    """

    def build_shingles(texts: list[bytes]) -> Ragged:
        return shingle_sets(map(bytes.lower, texts), width)

    def build_token_sets(
        shard: pa.Table, lookup_frequency: FrequencyLookup
    ) -> pa.Table:
        texts = to_utf8_bytes(shard["text"])
        sets = build_shingles(texts)
        counts = lookup_frequency(sets.values)
        is_candidate = (
            sets.sums(counts > 1) * threshold.denominator
            >= sets.sizes * threshold.numerator
        )
        mask = (counts > 1) & np.repeat(is_candidate, sets.sizes)
        shared = sets.where(mask)
        bit_lengths = np.frexp(counts[mask])[1].astype(np.int64)
        tokens = bit_lengths << HASH_BITS | (shared.values >> (64 - HASH_BITS)).view(
            np.int64
        )
        columns = {
            "id": pa.array(map(digest, texts), pa.binary()),
            **{name: shard[name] for name in KEY},
        }
        return pa.table(
            columns
            | {
                "size": sets.sizes,
                "tokens": sort_and_deduplicate(
                    Ragged(tokens, shared.bounds)
                ).to_arrow(),
            }
        )

    return materialize(
        map_with_frequencies(
            docs,
            lambda texts: build_shingles(texts).values,
            build_token_sets,
            SETS_SCHEMA,
        )
    )


def _assign_cells(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign sets to cells so that every similar pair shares at least one. Returns `cell`, `id` and `weight`."""
    num_shared = F.size("tokens").cast("long")
    size = col("size")
    numerator = threshold.numerator
    denominator = threshold.denominator
    prefix = F.slice(
        "tokens", 1, (num_shared - ceil(size * numerator / denominator) + 1).cast("int")
    )
    hub_rank = struct(
        (size - num_shared).alias("own"), (-col("tokens")[0]).alias("rarest"), "id"
    )
    set_stats = num_shared.alias("shared"), hub_rank.alias("oddness")
    postings = sets.where(num_shared > 0).select(
        "id", "size", *set_stats, posexplode(prefix).alias("position", "token")
    )
    # Positional filter: the maximum size of a matching set, if this is the first token that the two share.
    max_match_size = (
        floor((col("shared") - col("position")) * (numerator + denominator) / numerator)
        - size
    )
    postings = postings.withColumn("reach", max_match_size)

    token_stats = postings.groupBy("token").agg(
        F.min("oddness")["id"].alias("cell"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("furthest"),
        count("*").alias("holders"),
    )
    shared_postings = lookup_join(
        postings.drop("oddness"), token_stats.where(col("holders") > 1), ["token"]
    )
    candidates = shared_postings.where(
        (col("reach") >= col("smallest")) & (size <= col("furthest"))
    )
    return materialize(
        candidates.select(
            "cell", "id", (col("shared") + TOKENS_PER_SET).alias("weight")
        ).distinct()
    )


def _label_components(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the `id` and connected component `label` of each text that has at least one match."""

    def find_edges(tiles: DataFrame) -> DataFrame:
        return materialize(
            _join_tiles(
                tiles, sets, partial(_spanning_edges, threshold), "a binary, b binary"
            )
        )

    members = _assign_cells(sets, threshold)
    cells = members.groupBy("cell").agg(
        _block_count(members, lit(True)).alias("blocks"), count("*").alias("members")
    )
    cells = materialize(cells.where(col("members") > 1).drop("members"))
    edges = find_edges(_diagonal_tiles(members, cells))
    components = connected_components(edges).toDF("id", "label")

    oversized_cells = cells.where(col("blocks") > 1)
    if oversized_cells.isEmpty():
        return components
    components = materialize(components)
    unresolved = _unresolved_cell_members(
        lookup_join(members, oversized_cells, ["cell"], "left_semi"), components
    )
    if (
        unresolved.isEmpty()
        or (extra_edges := find_edges(_grid_tiles(unresolved))).isEmpty()
    ):
        return components
    return connected_components(edges.union(extra_edges)).toDF("id", "label")


def _block_count(members: DataFrame, condition: Column) -> Column:
    """Return an aggregate expression for the number of blocks needed by a cell's members matching `condition`."""
    num_blocks = ceil(
        F.sum(when(condition, col("weight"))) / rows_per_task(members.sparkSession)
    )
    return least(num_blocks, count_if(condition))


def _tile_columns(
    line: Column, column: Column, label: str, probes: bool, indexed: bool
) -> list[Column]:
    role_columns = (
        col(label).alias("label"),
        lit(probes).alias("probes"),
        lit(indexed).alias("indexed"),
    )
    return [
        col("cell"),
        line.alias("line"),
        column.alias("column"),
        col("id"),
        *role_columns,
    ]


def _assign_block(count_column: str) -> Column:
    return pmod(xxhash64("id"), col(count_column))


def _explode_blocks(count_column: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(count_column) - 1))


def _diagonal_tiles(members: DataFrame, cells: DataFrame) -> DataFrame:
    """Build tiles that join each block of a cell with itself and the hub."""
    non_hubs = lookup_join(members.where(col("id") != col("cell")), cells, ["cell"])
    hubs = cells.withColumn("id", col("cell"))
    block_columns = partial(
        _tile_columns, column=lit(0), label="id", probes=True, indexed=True
    )
    return non_hubs.select(block_columns(_assign_block("blocks"))).union(
        hubs.select(block_columns(_explode_blocks("blocks")))
    )


def _unresolved_cell_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of cells with multiple components, flagging those outside the largest as `probes`."""
    labelled = materialize(
        members.join(components, "id", "left").withColumn(
            "label", coalesce("label", "id")
        )
    )
    sizes = labelled.groupBy("cell", "label").count()
    cells = sizes.groupBy("cell").agg(
        F.max(struct("count", "label")).alias("largest"), count("*").alias("groups")
    )
    unresolved = lookup_join(labelled, cells.where(col("groups") > 1), ["cell"])
    return materialize(
        unresolved.select(
            *labelled.columns, (col("label") != col("largest.label")).alias("probes")
        )
    )


def _grid_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that join each block of a cell's `probes` with every block of its members."""
    grid_shapes = members.groupBy("cell").agg(
        _block_count(members, col("probes")).alias("lines"),
        _block_count(members, lit(True)).alias("columns"),
    )
    with_shapes = lookup_join(members, grid_shapes, ["cell"])
    probes = _tile_columns(
        _assign_block("lines"),
        _explode_blocks("columns"),
        "label",
        probes=True,
        indexed=False,
    )
    indexed = _tile_columns(
        _explode_blocks("lines"),
        _assign_block("columns"),
        "label",
        probes=False,
        indexed=True,
    )
    return with_shapes.where("probes").select(probes).union(with_shapes.select(indexed))


def _join_tiles(
    tiles: DataFrame,
    sets: DataFrame,
    join_fn: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    with_tokens = tiles.join(sets.where(F.size("tokens") > 0).drop("variant"), "id")
    # An explicit partition count prevents AQE from coalescing small but compute-heavy tiles.
    repartitioned = with_tokens.repartition(
        shuffle_partitions(sets.sparkSession), *TILE_KEYS
    )
    return repartitioned.groupBy(*TILE_KEYS).applyInArrow(
        lambda tile: join_fn(tile), schema
    )


def _find_tile_matches(
    tile: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Run `find_similar_sets` on `tile` and map the matches to its row indices."""
    tokens = Ragged.from_arrow(tile["tokens"])
    sizes = tile["size"].to_numpy()
    indexed, probes = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("indexed", "probes")
    )
    if len(indexed) and len(probes):
        join_sides = (
            TokenSets(tokens.take(rows), sizes[rows]) for rows in (indexed, probes)
        )
        for member, matches, overlaps in find_similar_sets(*join_sides, threshold):
            yield indexed[member], probes[matches], overlaps


def _spanning_edges(threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Return at most one edge per member, preserving the label connectivity of the tile's full edge set."""
    components = np.arange(len(tile))
    for member, matches, _ in _find_tile_matches(tile, threshold):
        merge_mask = np.zeros(len(tile), bool)
        merge_mask[components[matches]] = True
        components[merge_mask[components]] = components[member]
    edges = pa.table({"a": tile["label"], "b": tile["label"].take(components)})
    return edges.filter(components != np.arange(len(tile)))


def _all_edges(threshold: Fraction, tile: pa.Table) -> pa.Table:
    ids, sort_keys, sizes = (tile[name].to_pylist() for name in ("id", "place", "size"))
    edges = {"pair": [], "first": [], "second": [], "similarity": []}
    for member, matches, overlaps in _find_tile_matches(tile, threshold):
        for other, overlap in zip(matches.tolist(), overlaps.tolist()):
            if (sort_keys[member], ids[member]) < (sort_keys[other], ids[other]):
                edges["pair"].append(ids[member] + ids[other])
                edges["first"].append(sort_keys[member])
                edges["second"].append(sort_keys[other])
                edges["similarity"].append(
                    overlap / (sizes[member] + sizes[other] - overlap)
                )
    return pa.table(
        edges,
        pa.schema(zip(edges, [pa.binary(), pa.int64(), pa.int64(), pa.float64()])),
    )
