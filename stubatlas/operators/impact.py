"""Transitive impact analysis for stubs and edits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    size,
    split,
    struct,
    substr,
    transform,
)

from stubatlas.functions.definitions import get_stub_names
from stubatlas.graph.model import Graph, join_edge_endpoints
from stubatlas.graph.reach import (
    count_transitive_dependents,
    compute_hop_distances,
    find_nearest_dependency,
)
from stubatlas.keys import DEPENDENCY_KEY, EDGE_KEY, FILE_KEY, ROOT_KEY
from stubatlas.scaling.skew import lookup_join
from stubatlas.sources.storage import materialize


def top_blocking_stubs(
    graph: Graph, stub_files: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` stub files per root, ranked by number of transitive dependents."""
    counts = (
        count_transitive_dependents(graph)
        .withColumnRenamed("n_dependents", "n_blocked")
        .filter(col("n_blocked") > 0)
    )
    # Filtering on the rank lets Spark keep only the top rows of each partition before the shuffle.
    rank = row_number().over(
        Window.partitionBy(*ROOT_KEY).orderBy(desc("n_blocked"), "path")
    )
    ranked = stub_files.join(counts, FILE_KEY).select(
        "root_id",
        rank.alias("rank"),
        "path",
        "n_blocked",
        size("stubs").cast("long").alias("n_stubs"),
    )
    return ranked.filter(col("rank") <= top_n)


def hidden_stub_dependencies(graph: Graph, steps: DataFrame) -> DataFrame:
    """Find pairs of stub files connected only through finished files, flagging those the plan misorders.

    ``steps`` must be materialized and contain every stub file with its ``step``.
    """
    # Split each stub file into an outgoing node (">" prefix) and an incoming node so that no path passes through it.
    edges = join_edge_endpoints(
        graph.edges, steps.select(*FILE_KEY, lit(">").alias("mark")), "left"
    )
    endpoints = {
        "path": concat(coalesce("mark", lit("=")), "path"),
        "dep_path": concat(lit("="), "dep_path"),
    }
    edges = materialize(edges.withColumns(endpoints))
    sources = (
        edges.filter(isnotnull("mark") & isnull("dep_mark"))
        .select(*FILE_KEY)
        .distinct()
    )
    targets = (
        edges.filter(isnull("mark") & isnotnull("dep_mark"))
        .select(*DEPENDENCY_KEY)
        .distinct()
        .toDF(*FILE_KEY)
    )
    distances = compute_hop_distances(
        graph.with_edges(edges.select(*EDGE_KEY)), sources, targets
    )
    pairs = distances.withColumns({name: substr(name, lit(2)) for name in endpoints})
    pairs = pairs.filter((col("hops") > 1) & (col("path") != col("dep_path")))
    misordered = (col("step") < col("dep_step")).alias("misordered")
    return join_edge_endpoints(pairs, steps.select(*FILE_KEY, "step")).select(
        *EDGE_KEY, "hops", misordered
    )


def relevant_tests(
    graph: Graph, stub_files: DataFrame, test_files: DataFrame
) -> DataFrame:
    """Find the test files that transitively depend on each stub file, with minimum ``hops`` and test counts."""
    pairs = lookup_join(
        compute_hop_distances(graph, test_files, stub_files), test_files, FILE_KEY
    )
    path_columns = col("dep_path").alias("path"), col("path").alias("test_path")
    return pairs.select("root_id", *path_columns, "hops", "n_tests")


def change_impact(graph: Graph, edits: DataFrame, test_files: DataFrame) -> DataFrame:
    """Return edited files and their transitive dependents, with the nearest edited file and a test file flag."""
    changed = graph.nodes.join(edits.select(*FILE_KEY).distinct(), FILE_KEY).withColumn(
        "changed_path", col("path")
    )
    affected = find_nearest_dependency(graph, changed, ["changed_path"])
    flagged = affected.join(
        test_files.select(*FILE_KEY, lit(True).alias("is_test_file")), FILE_KEY, "left"
    )
    return flagged.fillna({"is_test_file": False})


def with_module_functions(facts: DataFrame) -> DataFrame:
    """Add the calls and stub names of non-async module-level functions, for use by ``blocked_functions``."""
    module_functions = F.filter(
        "functions", lambda func: func["is_top_level"] & ~func["is_async"]
    )
    callers = transform(
        module_functions,
        lambda func: struct(
            func["name"].alias("function"), func["calls"].alias("calls")
        ),
    )
    return facts.withColumns(
        {"callers": callers, "module_stubs": get_stub_names(module_functions)}
    )


def _build_function_node_id(path_column: str, function_column: str) -> Column:
    """Build a ``function/path`` node ID. Function names contain no slash, so it can be split on the first one."""
    return concat_ws("/", function_column, path_column)


def build_call_edges(modules: DataFrame, file_edges: DataFrame) -> DataFrame:
    """Resolve each unqualified call to a function in the same file, falling back to all matches in direct dependencies."""
    definitions = modules.select(
        *FILE_KEY, explode(array_distinct("callers.function")).alias("callee")
    )
    calls = modules.select(*FILE_KEY, inline("callers")).select(
        *FILE_KEY, "function", explode("calls").alias("callee")
    )
    calls = lookup_join(
        calls,
        definitions.withColumn("is_local", lit(True)),
        [*FILE_KEY, "callee"],
        "left",
    )
    local_calls = calls.filter("is_local").withColumn("dep_path", col("path"))
    imported_calls = lookup_join(calls.filter(isnull("is_local")), file_edges, FILE_KEY)
    imported_calls = lookup_join(
        imported_calls,
        definitions.withColumnRenamed("path", "dep_path"),
        [*DEPENDENCY_KEY, "callee"],
        "left_semi",
    )
    endpoints = _build_function_node_id("path", "function").alias(
        "path"
    ), _build_function_node_id("dep_path", "callee").alias("dep_path")
    return (
        local_calls.unionByName(imported_calls).select("root_id", *endpoints).distinct()
    )


def blocked_functions(modules: DataFrame, file_edges: DataFrame) -> DataFrame:
    """Find finished module-level functions that transitively call a stub, each with its nearest stub."""
    graph = Graph.from_edges(materialize(build_call_edges(modules, file_edges)))
    stubs = modules.select(
        "root_id",
        col("path").alias("stub_path"),
        explode("module_stubs").alias("stub_function"),
    )
    stubs = stubs.withColumn(
        "path", _build_function_node_id("stub_path", "stub_function")
    ).join(graph.nodes, FILE_KEY, "left_semi")
    blocked = find_nearest_dependency(
        graph, stubs, ["stub_path", "stub_function"]
    ).filter(col("hops") > 0)
    node_id_parts = split("path", "/", 2)
    return blocked.select(
        "root_id",
        node_id_parts[1].alias("path"),
        node_id_parts[0].alias("function"),
        "hops",
        "stub_path",
        "stub_function",
    )
