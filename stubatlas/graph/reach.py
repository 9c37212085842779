"""Graph reachability. Counts are computed from bitmaps or sketches, without enumerating the reachable pairs."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitmap_count,
    bitmap_or_agg,
    call_function,
    col,
    collect_set,
    concat,
    count_if,
    element_at,
    flatten,
    floor,
    lit,
    lpad,
    posexplode,
    repeat,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from stubatlas.frames import union_all
from stubatlas.graph.components import COMPONENT_KEY, Condensation, condense
from stubatlas.graph.model import Graph
from stubatlas.graph.propagation import (
    MIN_HOPS,
    NEAREST_SEED,
    PropagationRule,
    propagate,
)
from stubatlas.keys import EDGE_KEY, FILE_KEY, ROOT_KEY
from stubatlas.scaling.skew import lookup_join
from stubatlas.scaling.windows import with_row_number
from stubatlas.sources.storage import materialize

BITMAP_BITS = 4096
# Counts below this are exact; above it the standard error is about 3%.
SKETCH_SIZE = 1000


def _union_bitmaps(bitmaps: list[bytes]) -> bytes:
    union = reduce(or_, (int.from_bytes(bitmap, "little") for bitmap in bitmaps))
    return union.to_bytes((union.bit_length() + 7) // 8, "little")


def _union_sketches(sketches: list[list[float]]) -> list[float]:
    return sorted(set().union(*sketches))[:SKETCH_SIZE]


_BITMAP_UNION = PropagationRule(
    _union_bitmaps, lambda value: substring(bitmap_or_agg(value), 1, BITMAP_BITS // 8)
)
_SKETCH_UNION = PropagationRule(
    _union_sketches,
    lambda value: F.slice(
        sort_array(array_distinct(flatten(collect_set(value)))), 1, SKETCH_SIZE
    ),
)


def find_nearest_dependency(
    graph: Graph, targets: DataFrame, labels: list[str]
) -> DataFrame:
    """Return the ``hops`` to the nearest target and its ``labels``, for each node that is or depends on a target.

    Ties go to the target with the smallest labels.
    """
    seeds = targets.select(
        *FILE_KEY, struct(lit(0).alias("hops"), *labels).alias("value")
    )
    return propagate(graph.reversed(), seeds, NEAREST_SEED).select(*FILE_KEY, "value.*")


def compute_hop_distances(
    graph: Graph, sources: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return the shortest distance in ``hops`` from each source (path) to each target it reaches (dep_path).

    ``sources`` must be distinct. Each root is searched from whichever side has fewer nodes in that root.
    """
    sides = ((sources, False), (targets, True))
    endpoints = materialize(
        union_all(
            [
                side.select(*FILE_KEY, lit(flag).alias("is_target"))
                for side, flag in sides
            ]
        )
    )
    is_target = col("is_target")
    backwards = col("backwards")
    directions = endpoints.groupBy(*ROOT_KEY).agg(
        (count_if(is_target) < count_if(~is_target)).alias("backwards")
    )

    def orient_edges(edges: DataFrame) -> DataFrame:
        swapped = (("path", "dep_path"), ("dep_path", "path"))
        columns = {
            name: when(backwards, col(other)).otherwise(col(name))
            for name, other in swapped
        }
        return (
            lookup_join(edges, directions, ROOT_KEY)
            .withColumns(columns)
            .drop("backwards")
        )

    endpoints = lookup_join(endpoints, directions, ROOT_KEY)
    seeds = endpoints.filter(is_target == backwards).select(
        *FILE_KEY, col("path").alias("channel"), lit(0).alias("value")
    )
    search_graph = graph.with_edges(materialize(orient_edges(graph.edges)))
    distances = propagate(
        search_graph, seeds, MIN_HOPS, targets=endpoints.filter(is_target != backwards)
    )
    return orient_edges(
        distances.select("root_id", "channel", "path", "value").toDF(*EDGE_KEY, "hops")
    )


def _assign_component_bits(condensed: Condensation) -> DataFrame:
    """Assign one bit per component. Bitmaps are grouped by component size, so all bits in one have the same weight.

    Bits follow path order, so a package's modules, and therefore most nodes reachable from them, share a bitmap.
    """
    components = condensed.members.filter(col("path") == col("component")).drop(
        "component"
    )
    numbered = with_row_number(
        components, ["root_id", "component_size"], ["path"], fits=condensed.graph.fits
    )
    bit_index = (col("position") % BITMAP_BITS).cast("int")
    mask_hex = lpad(F.hex(call_function("shiftleft", lit(1), bit_index % 8)), 2, "0")
    bitmap = unhex(concat(repeat(lit("00"), shiftright(bit_index, 3)), mask_hex))
    channel = struct(
        "component_size", floor(col("position") / BITMAP_BITS).alias("page")
    )
    return numbered.select(*FILE_KEY, channel.alias("channel"), bitmap.alias("value"))


def _count_reaching_nodes(
    graph: Graph, component_bits: DataFrame, name: str
) -> DataFrame:
    """For each component, count the other nodes that can reach a given member."""
    bitmaps = propagate(graph, component_bits, _BITMAP_UNION).withColumnRenamed(
        "path", "component"
    )
    n_nodes = F.sum(bitmap_count("value") * col("channel.component_size"))
    return bitmaps.groupBy(*COMPONENT_KEY).agg((n_nodes - 1).alias(name))


def _compute_degrees(graph: Graph) -> DataFrame:
    edges = graph.edges.filter(col("path") != col("dep_path"))
    endpoints = edges.select(
        "root_id", posexplode(array("path", "dep_path")).alias("end", "path")
    )
    return (
        union_all([endpoints, graph.nodes])
        .groupBy(*FILE_KEY)
        .agg(
            count_if(col("end") == 0).alias("n_direct_dependencies"),
            count_if(col("end") == 1).alias("n_direct_dependents"),
        )
    )


def count_transitive_dependents(graph: Graph) -> DataFrame:
    """Return each node with ``n_dependents``, the exact number of other nodes that can reach it."""
    condensed = condense(graph)
    counts = _count_reaching_nodes(
        condensed.graph, _assign_component_bits(condensed), "n_dependents"
    )
    return lookup_join(condensed.members, counts, COMPONENT_KEY).select(
        *FILE_KEY, "n_dependents"
    )


def transitive_reach(graph: Graph) -> DataFrame:
    """Return exact counts of each node's direct and transitive dependencies and dependents, excluding itself."""
    condensed = condense(graph)
    component_bits = _assign_component_bits(condensed)
    dependencies = _count_reaching_nodes(
        condensed.graph.reversed(), component_bits, "n_dependencies"
    )
    dependents = _count_reaching_nodes(condensed.graph, component_bits, "n_dependents")
    counts = lookup_join(
        condensed.members, dependencies.join(dependents, COMPONENT_KEY), COMPONENT_KEY
    )
    return _compute_degrees(graph).join(
        counts.select(*FILE_KEY, "n_dependencies", "n_dependents"), FILE_KEY
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate a set's cardinality from its k-minimum-values (KMV) sketch (Beyer et al., SIGMOD 2007)."""
    estimate = F.round((SKETCH_SIZE - 1) / element_at(sketch, -1))
    return (
        when(size(sketch) < SKETCH_SIZE, size(sketch)).otherwise(estimate).cast("long")
    )


def approx_dependents(graph: Graph) -> DataFrame:
    """Count each node's direct dependents (``n_direct``) and estimate its transitive dependents (``n_affected``).

    ``n_affected`` includes the node itself. One sketch of bounded size is sent along each edge, so the work is linear
    regardless of the number of reachable pairs.
    """
    condensed = condense(graph)
    uniform_hash = xxhash64(*FILE_KEY) / 2.0**64 + 0.5
    hashes = condensed.members.select(
        "root_id", uniform_hash.alias("hash"), col("component").alias("path")
    )
    min_hashes = hashes.withColumn(
        "rank", row_number().over(Window.partitionBy(*FILE_KEY).orderBy("hash"))
    )
    min_hashes = min_hashes.filter(col("rank") <= SKETCH_SIZE)
    seeds = min_hashes.groupBy(*FILE_KEY).agg(
        sort_array(collect_set("hash")).alias("value")
    )
    sketches = propagate(condensed.graph, seeds, _SKETCH_UNION).withColumnRenamed(
        "path", "component"
    )
    estimates = sketches.select(
        *COMPONENT_KEY, _estimate_cardinality(col("value")).alias("n_affected")
    )
    direct_counts = _compute_degrees(graph).select(
        *FILE_KEY, col("n_direct_dependents").alias("n_direct")
    )
    return direct_counts.join(
        lookup_join(condensed.members, estimates, COMPONENT_KEY).select(
            *FILE_KEY, "n_affected"
        ),
        FILE_KEY,
    )
