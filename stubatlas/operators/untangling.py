"""Break load-time import cycles by deferring the imports that close them.

Only imports that run while a module loads can form a harmful cycle. Within each strongly connected component, the
immovable imports determine the load order of its files. Imports consistent with that order stay in place, and those
that violate it move into the functions that use them. A cycle therefore remains only if none of its imports can be
moved, and files outside cycles are never modified.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    format_string,
    inline,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    substring_index,
    when,
)

from stubatlas.frames import union_all
from stubatlas.functions.modules import module_name
from stubatlas.functions.paths import base_name
from stubatlas.graph.components import COMPONENT_KEY, condense, find_cycle_edges
from stubatlas.graph.model import Graph, join_edge_endpoints
from stubatlas.graph.ordering import compute_levels
from stubatlas.keys import DEPENDENCY_KEY, EDGE_KEY, FILE_KEY
from stubatlas.operators.ingestion import deduplicate_files
from stubatlas.scaling.skew import lookup_join
from stubatlas.scaling.tasks import map_rows, rebalance_partitions
from stubatlas.sources.storage import materialize
from stubatlas.syntax.imports import MovableImports

# The fact parts that must be parsed for the facts and import targets passed to ``break_import_cycles``.
CYCLE_BREAKING_PARTS = ("imports+names+line+runs_on_load", "attributes", "bindings")


def break_import_cycles(
    sources: DataFrame, facts: DataFrame, targets: DataFrame
) -> DataFrame:
    """Defer imports to break load-time cycles, returning one row per file on such a cycle.

    Takes materialized facts and the output of ``resolve_import_targets``. Duplicate rows are allowed.

    ``rewrite_status`` is ``rewritten`` if imports were moved (``moved_lines`` holds their original line numbers and
    ``new_content`` the new source), ``refused`` if the file stays on a cycle unmodified, and otherwise ``unchanged``.
    For files that are ``still_on_cycle``, ``refusal`` explains why the cycle could not be broken.
    """
    is_self_import = col("path") == col("dep_path")
    # A package that imports from itself is only loading its own submodules.
    load_time_imports = targets.filter(
        col("import.runs_on_load")
        & ~(is_self_import & (base_name("path") == "__init__.py"))
    )
    graph = Graph.from_edges(load_time_imports.select(*EDGE_KEY).distinct())
    statements = load_time_imports.select(
        *EDGE_KEY, "import.line", is_self_import.alias("from_itself")
    )
    statements = materialize(
        lookup_join(statements, find_cycle_edges(graph).hint("merge"), EDGE_KEY)
    )
    files = materialize(
        _get_files_on_cycles(
            statements, sources, _find_exported_names(statements, facts, targets)
        )
    )

    blockers_schema = "obstacles array<struct<line:int, obstacle:string, acts:boolean>>"
    blockers = map_rows(
        rebalance_partitions(files),
        ["content", "exported", "imports"],
        _find_move_blockers,
        blockers_schema,
    )
    edges = (
        statements.join(
            blockers.select(*FILE_KEY, inline("obstacles")), [*FILE_KEY, "line"]
        )
        .groupBy(*EDGE_KEY)
        .agg(
            collect_set("line").alias("lines"),
            F.min("obstacle").alias("obstacle"),
            bool_or("acts").alias("acts"),
        )
    )
    # If the dependency mutates this file's objects at load time, deferring the import would defer that side effect too.
    file_pair_window = Window.partitionBy(
        "root_id", sort_array(array("path", "dep_path"))
    )
    is_mutated_by_dep = count_if("acts").over(file_pair_window) > col("acts").cast(
        "int"
    )
    side_effect_reason = when(
        is_mutated_by_dep,
        format_string("loading %s has side effects on this file", "dep_path"),
    )
    edges = edges.withColumn("obstacle", coalesce("obstacle", side_effect_reason))
    rewrite_plan = files.select(*FILE_KEY, "component", "content").join(
        _plan_import_moves(materialize(edges)), FILE_KEY
    )
    # Rebalance because the plan is so small that adaptive execution would coalesce the rewriting into a few tasks.
    rewrite_plan = rebalance_partitions(rewrite_plan).withColumn(
        "lines", col("moved_lines")
    )
    return map_rows(
        rewrite_plan, ["content", "lines"], _move_imports, "new_content string"
    )


def _find_exported_names(
    statements: DataFrame, facts: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return the names that other files may use from each file on a cycle.

    These are the names imported from it, all attributes read in files that bind it as a module, and the attributes
    that any file in the root reads from an object with the same name as the module.
    """
    cycle_files = statements.select(*DEPENDENCY_KEY).distinct()
    importers = lookup_join(targets, cycle_files, DEPENDENCY_KEY, "left_semi")
    imported_names = importers.select(
        *DEPENDENCY_KEY, explode("import.names").alias("name")
    )
    attributes = facts.select(*FILE_KEY, inline("attributes"))
    module_importers = (
        importers.filter(size("import.names") == 0).select(*EDGE_KEY).distinct()
    )
    module_names = cycle_files.withColumn(
        "owner", substring_index(module_name("dep_path"), ".", -1)
    )
    # The merge hints stop Spark from broadcasting exploded facts, which it estimates at their pre-explode size.
    attribute_reads = [
        lookup_join(attributes, module_importers.hint("merge"), FILE_KEY),
        lookup_join(
            attributes.drop("path").distinct(),
            module_names.hint("merge"),
            ["root_id", "owner"],
        ),
    ]
    used_names = (
        union_all([imported_names, *attribute_reads])
        .select(*DEPENDENCY_KEY, "name")
        .distinct()
        .toDF(*FILE_KEY, "name")
    )
    # A file can only export names it binds, so the list for a widely imported file is bounded by that file's size.
    cycle_facts = facts.join(cycle_files.toDF(*FILE_KEY), FILE_KEY, "left_semi")
    bound_names = cycle_facts.select(
        *FILE_KEY, explode(array_append("bindings", "*")).alias("name")
    )
    return used_names.join(bound_names.hint("merge"), [*FILE_KEY, "name"], "left_semi")


def _get_files_on_cycles(
    statements: DataFrame, sources: DataFrame, exported_names: DataFrame
) -> DataFrame:
    """Return each file on a cycle with its content, its cyclic ``imports`` and its exported names."""
    files = statements.groupBy(*FILE_KEY, "component").agg(
        collect_set(struct("line", "from_itself")).alias("imports")
    )
    files = deduplicate_files(
        sources.select(*FILE_KEY, "content").join(files, FILE_KEY)
    )
    files = files.join(
        exported_names.groupBy(*FILE_KEY).agg(collect_set("name").alias("exported")),
        FILE_KEY,
        "left",
    )
    # Everything a package's __init__ imports is part of its public API, whether or not this workspace uses it.
    exported = when(base_name("path") == "__init__.py", lit(["*"])).otherwise(
        coalesce("exported", array())
    )
    return files.withColumn("exported", exported)


def _plan_import_moves(edges: DataFrame) -> DataFrame:
    """Select the movable imports that violate the load order, and flag files on cycles of immovable imports."""
    is_movable = isnull("obstacle")
    condensed = condense(
        Graph.of(
            edges.select(*FILE_KEY).distinct(),
            edges.filter(~is_movable).select(*EDGE_KEY),
        )
    )
    load_order = lookup_join(
        condensed.members,
        compute_levels(condensed.graph).withColumnRenamed("path", "component"),
        COMPONENT_KEY,
    )
    edges_with_order = join_edge_endpoints(
        edges,
        materialize(
            load_order.select(*FILE_KEY, struct("level", "component").alias("place"))
        ),
    )

    violates_order = (col("place") < col("dep_place")) | (
        col("path") == col("dep_path")
    )
    moved_lines = collect_list(when(is_movable & violates_order, col("lines")))
    refusal = F.min(when(col("place") == col("dep_place"), col("obstacle")))
    status = (
        when(size(moved_lines) > 0, "rewritten")
        .when(refusal.isNotNull(), "refused")
        .otherwise("unchanged")
    )
    return edges_with_order.groupBy(*FILE_KEY).agg(
        status.alias("rewrite_status"),
        sort_array(array_distinct(flatten(moved_lines))).alias("moved_lines"),
        refusal.isNotNull().alias("still_on_cycle"),
        refusal.alias("refusal"),
    )


def _find_move_blockers(
    content: str, exported: list[str], imports: list[dict]
) -> tuple[list]:
    movable = MovableImports(content, exported)
    return (
        [
            (
                stmt["line"],
                movable.obstacle(**stmt),
                movable.acts_on_import(stmt["line"]),
            )
            for stmt in imports
        ],
    )


def _move_imports(content: str, lines: list[int]) -> tuple[str | None]:
    return (MovableImports(content).moved(lines) if lines else None,)
