"""Exact Jaccard similarity self-join on word shingles, using prefix filtering.

1. Sort each text's shingles by ascending corpus frequency. Two similar sets must share a shingle in their short
   prefixes. Identical sets are deduplicated to one representative.
2. Join representatives on their prefix shingles. A shingle's anchor is the minimum key containing it, and all sets
   with a shingle of the same anchor form a neighbourhood. A set is thus shuffled once per neighbourhood, not per pair.
3. Partition neighbourhoods into tiles of bounded size, then apply the length, positional and suffix filters and verify
   the candidate pairs. Each pair is assigned to exactly one tile, in the neighbourhood of its first common shingle.
4. Hash-partition each multi-tile neighbourhood in two rounds (the ``deal`` column), which connects most of a
   near-duplicate cluster. Cover the remaining pairs by probing every tile with the sets outside the largest component.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.llm.columns import unwrap, wrap
from classmill.llm.components import connected_components
from classmill.llm.corpus_counts import map_with_counts
from classmill.llm.shingles import PrefixIndex, ordered_sets, shingle_sets
from classmill.operators.lookup import Lookup
from classmill.runtime.scratch import stored

_TILE_SETS = 128
_TILE_SHINGLES = 500_000
_DEALS = 2


class JaccardJoin:
    """Match documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, A to Z are lower-cased, and shingles are compared by 56-bit hashes. A text
    shorter than ``width`` words has one shingle. Null texts and texts without words have no shingles and never match;
    nor do rows with a null key. Rows that share a key form one node with the union of their edges. Only ``key`` and
    ``text`` are read, so other columns may have any name. Texts are not truncated, the threshold is inclusive, and
    empty input gives empty results. The constructor computes the neighbourhoods eagerly.
    """

    def __init__(
        self,
        documents: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        key: str = "doc_id",
        text: str = "text",
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )
        self._documents, self._key = documents, key
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        rows = documents.select(
            F.col(key).alias("key"), F.col(text).cast("string").alias("content")
        )
        self._key_type = rows.schema["key"].dataType.simpleString()

        sets = map_with_counts(
            rows,
            ["key", "content"],
            lambda block: shingle_sets(block["content"], width)[0],
            partial(ordered_sets, width=width, threshold=self._threshold),
            f"key {self._key_type}, size long, tokens binary, prefix array<long>",
        )
        self._sets = stored(sets.withColumn("digest", _set_digest()))
        first_values = [
            F.first(name).alias(name) for name in ("size", "tokens", "prefix")
        ]
        self._representatives = stored(
            self._sets.where(F.isnotnull("digest"))
            .groupBy("digest")
            .agg(F.min("key").alias("key"), *first_values)
        )
        self._members = _neighbourhoods(self._representatives)

    def membership(self) -> DataFrame:
        """Return each row's key, ``n_shingles`` and ``representative_id`` (the minimum key with an identical set)."""
        min_keys = Lookup.of(
            self._representatives.select("digest", F.col("key").alias("least")),
            ["digest"],
        )
        # Texts that cannot match have a null digest. Exclude them from the join to avoid severe key skew.
        matched = min_keys.attach(
            self._sets.where(F.isnotnull("digest")).select("key", "size", "digest")
        )
        unmatched = self._sets.where(F.isnull("digest")).select("key", "size", "key")
        return (
            matched.select("key", "size", "least")
            .union(unmatched)
            .toDF(self._key, "n_shingles", "representative_id")
        )

    def pairs(self) -> DataFrame:
        """Return all similar representative pairs: ``left_id`` < ``right_id``, ``n_shared`` and ``n_total`` shingles."""
        singletons = self._members.withColumn("component", F.col("key"))
        edges = self._links(
            _self_join_tiles(singletons).unionByName(_probe_tiles(singletons)),
            skip_connected=False,
        )
        return edges.drop("component")

    def components(self) -> DataFrame:
        """Return each row's key, ``n_shingles`` and ``component_id`` (the minimum key in its connected component).

        ``component_id`` is null for a null key. Pairs that are already connected are not verified, so the cost of a
        near-duplicate cluster is roughly linear in its size.
        """
        membership = stored(self.membership()).toDF("key", "size", "least")
        initial_edges = self._stars(
            _self_join_tiles(self._members.withColumn("component", F.col("key")))
        )
        components = connected_components(
            initial_edges.union(membership.select("key", "least"))
        )

        probe_edges = stored(
            self._stars(_probe_tiles(_with_component(self._members, components)))
        )
        if probe_edges.count():
            components = connected_components(probe_edges.union(components.table))
        labelled = _with_component(membership, components).select(
            "key", "size", "component"
        )
        return labelled.toDF(self._key, "n_shingles", "component_id")

    def deduplicated(self) -> DataFrame:
        """Return the document with the minimum key in each component. Ties on a duplicate key are broken arbitrarily."""
        keys = (
            self.components().toDF("key", "size", "component").where(F.isnotnull("key"))
        )
        key_counts = (
            keys.groupBy("key", "component")
            .count()
            .withColumn("is_least", F.col("key") == F.col("component"))
        )
        affected = stored(
            key_counts.where(~F.col("is_least") | (F.col("count") > 1)).select(
                "key", "is_least"
            )
        )
        rows = Lookup.of(affected, ["key"]).attach(
            wrap(self._documents, key=F.col(self._key))
        )
        deduped = rows.where(F.isnull("is_least"))
        if affected.where("is_least").count():
            deduped = deduped.unionByName(
                rows.where("is_least").dropDuplicates(["key"])
            )
        return unwrap(deduped)

    def _stars(self, tiles: DataFrame) -> DataFrame:
        edges = self._links(tiles, skip_connected=True)
        return edges.select(
            F.explode(F.array("left_id", "right_id")).alias("key"), "component"
        )

    def _links(self, tiles: DataFrame, skip_connected: bool) -> DataFrame:
        threshold = self._threshold
        key_type = self._key_type

        def join_tile(tile: pa.Table) -> pa.Table:
            return _join_tile(tile, threshold, skip_connected)

        with_tokens = tiles.join(
            self._representatives.select("digest", "tokens"), "digest"
        )
        schema = f"left_id {key_type}, right_id {key_type}, component {key_type}, n_shared long, n_total long"
        return with_tokens.groupBy("anchor", "deal", "row", "column").applyInArrow(
            join_tile, schema
        )


def _set_digest() -> Column:
    """Hash a set for deduplication; null if the row cannot match. A set with unshared shingles gets a unique digest."""
    is_complete = F.octet_length("tokens") == 8 * F.col("size")
    salt = F.when(is_complete, F.lit("")).otherwise(F.concat_ws(":", "key", "size"))
    digest = F.unhex(F.md5(F.concat(F.md5("tokens"), salt)))
    return F.when((F.octet_length("tokens") > 0) & F.isnotnull("key"), digest)


def _neighbourhoods(representatives: DataFrame) -> DataFrame:
    """Return one row per anchor and set, with its ``own_tokens`` for that anchor and the tile row count ``n_rows``."""
    postings = representatives.select(
        "digest", "key", "size", F.explode("prefix").alias("token")
    )
    anchors = postings.groupBy("token").agg(
        F.min("key").alias("anchor"), F.count("*").alias("n_sets")
    )
    anchored = Lookup.of(
        stored(anchors.where("n_sets > 1").drop("n_sets")), ["token"]
    ).attach(postings)
    members = stored(
        anchored.where(F.isnotnull("anchor"))
        .groupBy("anchor", "digest", "key", "size")
        .agg(F.collect_list("token").alias("own_tokens"))
    )
    sizes = members.groupBy("anchor").agg(
        _n_tiles(F.count("*"), F.sum("size")).alias("n_rows")
    )
    return (
        Lookup.of(stored(sizes.where("n_rows > 1")), ["anchor"])
        .attach(members)
        .fillna({"n_rows": 1})
    )


def _self_join_tiles(members: DataFrame) -> DataFrame:
    """Build tiles in which every set is on both the probe side (``visits``) and the build side (``hosts``)."""
    rounds = F.sequence(F.lit(0), F.when(F.col("n_rows") > 1, _DEALS - 1).otherwise(0))
    replicated = members.withColumn("deal", F.explode(rounds))
    true = F.lit(True)
    return _tile_rows(
        replicated,
        F.col("deal"),
        _tile_row_indices()[F.col("deal")],
        F.lit(0),
        true,
        true,
        true,
    )


def _probe_tiles(members: DataFrame) -> DataFrame:
    """Build a tile grid for each multi-tile neighbourhood.

    Every set is replicated along a row as the build side. Sets outside the largest component are also replicated
    along a column as the probe side.
    """
    members = members.where("n_rows > 1")
    sizes = members.groupBy("anchor", "component").agg(
        F.count("*").alias("n_sets"), F.sum("size").alias("size")
    )
    largest = F.max(F.struct("n_sets", "size", "component"))
    n_columns = _n_tiles(F.sum("n_sets") - largest.n_sets, F.sum("size") - largest.size)
    grids = sizes.groupBy("anchor").agg(
        largest.component.alias("largest"), n_columns.alias("n_columns")
    )
    members = (
        Lookup.of(stored(grids), ["anchor"]).attach(members).where("n_columns > 0")
    )

    is_probe = F.col("component") != F.col("largest")
    round_id = F.lit(_DEALS)
    true = F.lit(True)
    false = F.lit(False)
    build_side = members.withColumn(
        "along", F.explode(F.sequence(F.lit(0), F.col("n_columns") - 1))
    )
    probe_side = members.where(is_probe).withColumn(
        "along", F.explode(F.sequence(F.lit(0), F.col("n_rows") - 1))
    )
    probe_column = F.pmod(F.xxhash64("digest", round_id), "n_columns")
    return _tile_rows(
        build_side,
        round_id,
        _tile_row_indices()[0],
        F.col("along"),
        false,
        true,
        is_probe,
    ).unionByName(
        _tile_rows(
            probe_side, round_id, F.col("along"), probe_column, true, false, true
        )
    )


def _tile_rows(
    members: DataFrame,
    deal: Column,
    row: Column,
    column: Column,
    visits: Column,
    hosts: Column,
    travels: Column,
) -> DataFrame:
    """Select each set with its tile coordinates and join roles.

    ``travels`` flags sets that are on the probe side of any tile. For two such sets, only the smaller key probes
    for the other.
    """
    coordinates = {
        "deal": deal,
        "row": row,
        "column": column.cast("long"),
        "seats": _tile_row_indices(),
    }
    roles = {"visits": visits, "hosts": hosts, "travels": travels}
    aliased = [value.alias(name) for name, value in (coordinates | roles).items()]
    return members.select(
        "anchor", "digest", "key", "size", "own_tokens", "component", *aliased
    )


def _tile_row_indices() -> Column:
    """Return a set's tile row index for each partitioning round."""
    return F.array(
        *[
            F.pmod(F.xxhash64("digest", F.lit(round_id)), "n_rows")
            for round_id in range(_DEALS)
        ]
    )


def _n_tiles(n_sets: Column, n_shingles: Column) -> Column:
    return F.ceil(F.greatest(n_sets / _TILE_SETS, n_shingles / _TILE_SHINGLES))


def _with_component(rows: DataFrame, components: Lookup) -> DataFrame:
    return components.attach(rows).withColumn(
        "component", F.coalesce("component", "key")
    )


def _join_tile(tile: pa.Table, threshold: Fraction, skip_connected: bool) -> pa.Table:
    tile = tile.sort_by("key").combine_chunks()
    sizes, is_probe, is_build, ever_probes = (
        tile[name].to_numpy() for name in ("size", "visits", "hosts", "travels")
    )
    index = PrefixIndex(
        tile["tokens"],
        sizes,
        tile["own_tokens"].chunk(0).flatten().to_numpy(),
        threshold,
    )
    previous_tiles = (
        tile["seats"]
        .chunk(0)
        .flatten()
        .to_numpy()
        .reshape(len(tile), -1)[:, : tile["deal"][0].as_py()]
    )
    # Label each component with the index of its first row, which holds its minimum key because the tile is sorted.
    _, first_rows, inverse = np.unique(
        tile["component"].to_numpy(), return_index=True, return_inverse=True
    )
    labels = first_rows[inverse]
    rows = np.arange(len(tile))
    edges = []

    for row in np.flatnonzero(is_probe):
        already_compared = (previous_tiles == previous_tiles[row]).any(axis=1)
        candidates = (
            is_build
            & (~ever_probes | (rows > row))
            & ~already_compared
            & (labels != labels[row])
        )
        for match_row, n_shared in (
            index.links_of(row, candidates) if candidates.any() else ()
        ):
            edges.append((min(row, match_row), max(row, match_row), n_shared))
            if skip_connected:
                min_label, max_label = sorted(labels[[row, match_row]])
                labels[labels == max_label] = min_label
                candidates &= labels != min_label

    left, right, n_shared = np.array(edges, np.int64).reshape(-1, 3).T
    key_indices = {"left_id": left, "right_id": right, "component": labels[left]}
    counts = {"n_shared": n_shared, "n_total": sizes[left] + sizes[right] - n_shared}
    return pa.table(
        {name: tile["key"].take(indices) for name, indices in key_indices.items()}
        | counts
    )
