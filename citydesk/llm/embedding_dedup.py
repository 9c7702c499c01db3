"""Find near-duplicate embeddings by cosine similarity, using an inverted multi-index.

Exact duplicates are collapsed first. Each distinct vector is assigned to its nearest (home) cell
and probes as many nearby cells as the target recall requires. Probes are shuffled as quantized
codes; full vectors go only to cells where the codes cannot rule out a link. Comparisons run in
blocks, which splits a skewed cell into many tasks that return only counts and a spanning forest.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    first,
    forall,
    greatest,
    inline,
    isnotnull,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, ByteType, DoubleType, LongType, StructType

from citydesk.llm.multi_index import (
    MultiIndex,
    group_by_dimension,
    estimate_n_probes,
    is_candidate_pair,
    normalize_rows,
)
from citydesk.llm.short_codes import candidate_mask, quantize
from citydesk.operators.components import connected_components, find_roots
from citydesk.operators.joins import join_summary, hint_lookup_join
from citydesk.storage import releasing_shuffles, scratch_table

MIN_COSINE = 0.98

# Minimum number of training vectors per codebook entry.
_SAMPLES_PER_CODE = 16


@dataclass(frozen=True)
class IndexSettings:
    """Index training and search settings. All vectors are indexed, regardless of sampling.

    Codebooks are trained on at most `sample_values` components of sampled vectors and target
    `cell_size` vectors per cell. Recall is measured by brute-force search for `recall_queries`
    sampled vectors. Each task compares two blocks of about `block_size` vectors.
    """

    target_recall: float = 0.99
    sample_values: int = 4_000_000
    recall_queries: int = 1_000
    cell_size: int = 64
    block_size: int = 512


@dataclass(frozen=True)
class EmbeddingGroups:
    """The result rows, the number of cells probed per vector, and the measured recall.

    `recall` is None if none of the sampled vectors has a link to a different vector.
    """

    rows: DataFrame
    n_cells_visited: int
    recall: float | None


def _digest(label: Column, vector: Column) -> Column:
    """Return a 128-bit hash of the label and vector, or null if either is invalid for matching."""
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = label.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    return when(is_valid, struct(xxhash64(label, vector), xxhash64(vector, label)))


def _distinct_vectors(df: DataFrame) -> DataFrame:
    """Deduplicate to one `node` per digest. Comparisons stay within a `group` (label, dimension)."""
    return (
        df.where(isnotnull("digest"))
        .groupBy(
            "digest", struct("label", F.size("vector").alias("width")).alias("group")
        )
        .agg(
            first("vector").alias("vector"),
            F.min("id").alias("id"),
            count("*").alias("n"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _sample_vectors(nodes: DataFrame, n_nodes: int, size: int) -> pa.Table:
    """Sample up to `size` vectors by digest, which is pseudorandom but deterministic."""
    is_sampled = pmod(xxhash64("digest"), lit(n_nodes)) < 2 * size + 100
    sampled = nodes.where(is_sampled).orderBy("digest").limit(size)
    return sampled.select(xxhash64("group").alias("group"), "vector").toArrow()


def _measure_recall(
    nodes: DataFrame,
    queries: pa.Table,
    index: MultiIndex,
    n_probes: int,
    min_cosine: float,
) -> float | None:
    """Return the fraction of links between `queries` and other vectors that the index finds."""
    query_groups = queries["group"].to_numpy()
    queries_by_dim = {
        unit_vectors.shape[1]: (
            query_groups[positions],
            unit_vectors,
            index.nearest_cells(unit_vectors, n_probes),
        )
        for positions, unit_vectors in group_by_dimension(
            queries["vector"].combine_chunks()
        )
    }

    def count_links(batches):
        n_links = n_found = 0
        for batch in batches:
            for positions, unit_vectors in group_by_dimension(batch["vector"]):
                batch_groups = batch["group"].to_numpy()[positions]
                cells = index.nearest_cells(unit_vectors, n_probes)
                for group, query_vector, query_cells in zip(
                    *queries_by_dim.get(unit_vectors.shape[1], ())
                ):
                    neighbour_cells = cells[
                        (batch_groups == group)
                        & (unit_vectors @ query_vector >= min_cosine)
                    ]
                    n_links = n_links + len(neighbour_cells)
                    n_found = (
                        n_found + is_candidate_pair(query_cells, neighbour_cells).sum()
                    )
        yield pa.record_batch({"n_links": [n_links], "n_found": [int(n_found)]})

    vectors = nodes.select(xxhash64("group").alias("group"), "vector")
    totals = (
        vectors.mapInArrow(count_links, "n_links bigint, n_found bigint")
        .groupBy()
        .sum()
    )
    n_links, n_found = (total - queries.num_rows for total in totals.first())
    return n_found / n_links if n_links > 0 else None


def _tune_index(
    nodes: DataFrame, min_cosine: float, settings: IndexSettings
) -> tuple[MultiIndex, int, float | None]:
    """Fit an index on the most common dimension; return it with its probe count and recall."""
    dim_counts = nodes.groupBy(F.size("vector").alias("width")).count()
    most_common_dim = max_by("width", struct("count", "width"))
    n_nodes, dim = dim_counts.agg(F.sum("count"), most_common_dim).first()
    if not n_nodes:
        return MultiIndex.fit(np.ones((1, 1)), 1), 1, None
    training_nodes = nodes.where(F.size("vector") == dim)
    sample = _sample_vectors(
        training_nodes, training_nodes.count(), max(settings.sample_values // dim, 1)
    )
    ((_, unit_vectors),) = group_by_dimension(sample["vector"].combine_chunks())
    n_codes = min(
        math.sqrt(n_nodes / settings.cell_size), len(unit_vectors) / _SAMPLES_PER_CODE
    )
    index = MultiIndex.fit(unit_vectors, math.ceil(n_codes))

    target_recall = settings.target_recall
    n_queries = settings.recall_queries
    n_probes = estimate_n_probes(
        index, unit_vectors[-n_queries:], min_cosine, target_recall
    )
    queries = _sample_vectors(nodes, n_nodes, n_queries)
    while True:
        recall = _measure_recall(nodes, queries, index, n_probes, min_cosine)
        if recall is None or recall >= target_recall or n_probes == index.n_cells:
            return index, n_probes, recall
        n_probes = min(2 * n_probes, index.n_cells)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _build_quantized_probes(
    nodes: DataFrame, index: MultiIndex, n_probes: int
) -> DataFrame:
    """Return one row per node and probed `cell`, with the quantized `vector` and its `error`.

    Cells numbered below the home cell are skipped; those pairs rely on the reverse probe.
    """

    def assign_cells(batches):
        for batch in batches:
            for positions, unit_vectors in group_by_dimension(batch["vector"]):
                codes, errors = quantize(unit_vectors)
                probe_columns = (
                    _to_list_array(index.nearest_cells(unit_vectors, n_probes)),
                    _to_list_array(codes),
                    errors,
                )
                key_columns = batch.select(["group", "node"]).take(positions).columns
                yield pa.record_batch([*key_columns, *probe_columns], schema.names)

    schema = (
        StructType([nodes.schema["group"], nodes.schema["node"]])
        .add("cells", ArrayType(LongType()))
        .add("vector", ArrayType(ByteType()))
        .add("error", DoubleType())
    )
    indexed = nodes.select("group", "node", "vector").mapInArrow(assign_cells, schema)
    cell, home_cell = col("cell"), col("cells")[0]
    return (
        scratch_table(indexed)
        .withColumn("cell", explode("cells"))
        .where(cell >= home_cell)
        .withColumn("is_home", cell == home_cell)
    )


def _block_pairs(probes: DataFrame, block_size: int, *extra_fields: str) -> DataFrame:
    """Pair each block of a `cell`'s own vectors (`residents`) with each probe block (`visitors`).

    Each block member is a struct of `node`, `is_home`, `extra_fields` and `vector`.
    """
    keys = ["group", "cell"]
    row_counts = {
        "n_resident_blocks": count_if("is_home"),
        "n_visitor_blocks": count("*"),
    }
    skewed_cells = (
        probes.groupBy(*keys)
        .agg(
            *(
                ceil(n_rows / block_size).alias(name)
                for name, n_rows in row_counts.items()
            )
        )
        .where("n_visitor_blocks > 1")
    )
    n_home_blocks, n_probe_blocks = (greatest(name, lit(1)) for name in row_counts)
    home_block, probe_block = (
        pmod(xxhash64("node"), n) for n in (n_home_blocks, n_probe_blocks)
    )
    probe_pairs = transform(
        sequence(lit(0), n_home_blocks - 1), lambda i: array(i, probe_block)
    )
    home_pairs = transform(
        sequence(lit(0), n_probe_blocks - 1), lambda i: array(home_block, i)
    )
    is_home, pair = col("is_home"), col("pair")
    pairs = when(is_home, array_union(probe_pairs, home_pairs)).otherwise(probe_pairs)
    member = struct("node", "is_home", *extra_fields, "vector")
    return (
        probes.join(
            hint_lookup_join(scratch_table(skewed_cells), row_bytes=96), keys, "left"
        )
        .withColumn("pair", explode(pairs))
        .groupBy(*keys, "pair")
        .agg(
            collect_list(when(pair[1] == probe_block, member)).alias("visitors"),
            collect_list(when(is_home & (pair[0] == home_block), member)).alias(
                "residents"
            ),
        )
        .where((F.size("residents") > 0) & (F.size("visitors") > 0))
        .select("cell", "visitors", "residents")
    )


def _unpack_blocks(blocks: pa.ListArray) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each block as one NumPy array per field, with the last normalized to unit vectors."""
    members = blocks.flatten()
    *columns, vectors = members.flatten()
    columns = [column.to_numpy(zero_copy_only=False) for column in columns]
    values = vectors.values.to_numpy()
    offsets = vectors.offsets.to_numpy()
    end = 0
    for size in blocks.value_lengths().to_numpy():
        start, end = end, end + size
        unit_vectors = normalize_rows(
            values[offsets[start] : offsets[end]].reshape(size, -1)
        )
        yield *(column[start:end] for column in columns), unit_vectors


def _screen_candidates(
    probes: DataFrame, min_cosine: float, block_size: int
) -> DataFrame:
    """Prefilter on quantized codes, collecting as `visits` each `node`'s probes that may match."""

    def screen(batches):
        for batch in batches:
            results = []
            for (
                cell,
                (a, a_is_home, a_errors, a_codes),
                (b, b_is_home, b_errors, b_codes),
            ) in zip(
                batch["cell"].to_numpy(),
                _unpack_blocks(batch["visitors"]),
                _unpack_blocks(batch["residents"]),
            ):
                pair_mask = candidate_mask(
                    a_codes, a_errors, b_codes, b_errors, min_cosine
                )
                pair_mask &= a[:, None] != b
                if pair_mask.any():
                    nodes = np.append(a, b)
                    is_home = np.append(a_is_home, b_is_home)
                    has_candidate = np.append(
                        pair_mask.any(axis=1), pair_mask.any(axis=0)
                    )
                    results.append(
                        np.stack([nodes, np.full_like(nodes, cell), is_home])[
                            :, has_candidate
                        ]
                    )
            if results:
                yield pa.record_batch(
                    list(np.hstack(results)), ["node", "cell", "home"]
                )

    probe = struct("cell", (col("home") == 1).alias("is_home"))
    return (
        _block_pairs(probes, block_size, "error")
        .mapInArrow(screen, "node bigint, cell bigint, home bigint")
        .groupBy("node")
        .agg(collect_set(probe).alias("visits"))
    )


def _join_full_vectors(nodes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join the full-precision vectors onto the probes that passed screening."""
    candidate_lookup = hint_lookup_join(
        scratch_table(candidates), row_bytes=96 + 32 * F.size("visits")
    )
    with_vectors = nodes.select("group", "node", "n", "vector").join(
        candidate_lookup, "node"
    )
    return scratch_table(with_vectors).select(
        "group", "node", "n", "vector", inline("visits")
    )


def _verify_candidates(
    probes: DataFrame, min_cosine: float, block_size: int
) -> DataFrame:
    """Check exact cosines and return each linked `node`'s link count and `root` per block pair."""

    def verify(batches):
        for batch in batches:
            results = []
            for probe_block, home_block in zip(
                _unpack_blocks(batch["visitors"]), _unpack_blocks(batch["residents"])
            ):
                (a, a_is_home, a_counts, a_vectors), (b, _, b_counts, b_vectors) = (
                    probe_block,
                    home_block,
                )
                # Vectors with the same home cell probe each other, so count those pairs only once.
                links = (a_vectors @ b_vectors.T >= min_cosine) & (
                    ~a_is_home[:, None] | (a[:, None] < b)
                )
                if links.any():
                    nodes = np.append(a, b)
                    n_links = np.append(links @ b_counts, a_counts @ links)
                    rows, columns = links.nonzero()
                    roots = nodes[find_roots(len(nodes), rows, len(a) + columns)]
                    results.append(np.stack([nodes, n_links, roots])[:, n_links > 0])
            if results:
                yield pa.record_batch(
                    list(np.hstack(results)), ["node", "n_links", "root"]
                )

    pairs = _block_pairs(probes, block_size, "n")
    return pairs.mapInArrow(verify, "node bigint, n_links bigint, root bigint")


def _summarize_links(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Compute `n_links` and `component_id` for each digest."""
    components = connected_components(
        links.where("node != root").selectExpr("node a", "root b")
    )
    members = scratch_table(
        nodes.join(components, "node", "left")
        .join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .select(
            "digest",
            "id",
            (coalesce("n_links", lit(0)) + col("n") - 1).alias("n_links"),
            coalesce("component", "node").alias("component"),
        )
    )
    component_ids = members.groupBy("component").agg(F.min("id").alias("component_id"))
    return join_summary(members.drop("id"), component_ids, ["component"])


def find_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    settings: IndexSettings = IndexSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> EmbeddingGroups:
    """Return each row's id, `n_links`, `component_id` (its component's minimum id) and `kept`.

    Two rows are linked if they share a label and dimension, the index makes them a candidate pair,
    and their double-precision cosine similarity is at least `min_cosine`. Identical vectors are
    always linked. Without a `label_column`, all rows share one label.

    The result has one row per input row, and duplicate rows link to each other. A row has no links
    if its label is null or its vector is null, empty, zero or has a null or non-finite component.
    Rows with a null id can be linked, but `component_id` is null only if the component has no other
    id. Other columns are ignored, and empty input produces empty output.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    label = col(label_column) if label_column else lit(0)
    df = embeddings.select(id_column, label, vector_column).toDF(
        "id", "label", "vector"
    )
    df = df.withColumn("digest", _digest(col("label"), col("vector")))
    with releasing_shuffles(df.sparkSession):
        nodes = scratch_table(_distinct_vectors(df))
        index, n_probes, recall = _tune_index(nodes, min_cosine, settings)
        candidates = _screen_candidates(
            _build_quantized_probes(nodes, index, n_probes),
            min_cosine,
            settings.block_size,
        )
        probes = _join_full_vectors(nodes, candidates)
        links = scratch_table(
            _verify_candidates(probes, min_cosine, settings.block_size)
        )
    summaries = _summarize_links(nodes, links)

    component_id = coalesce("component_id", "id")
    result = join_summary(
        df.select("id", "digest"), summaries, ["digest"], "left"
    ).select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )
    return EmbeddingGroups(result, n_probes, recall)
