"""Validate edits against the plan: function changes, broken imports and library acceptance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    equal_null,
    exists,
    explode,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    substr,
    when,
)

from stubatlas.frames import union_all
from stubatlas.functions.definitions import is_stub
from stubatlas.functions.modules import module_name, resolve_relative_import
from stubatlas.functions.paths import is_python_path
from stubatlas.graph.model import Graph
from stubatlas.graph.propagation import MIN_VALUE, propagate
from stubatlas.keys import DEPENDENCY_KEY, EDGE_KEY, FILE_KEY, LIBRARY_KEY
from stubatlas.operators.dependencies import module_index
from stubatlas.operators.discovery import filter_python_sources, explode_ancestor_paths
from stubatlas.operators.edits import (
    VERSION_ORDER,
    edits_to_versions,
    latest_versions,
    snapshot_to_versions,
)
from stubatlas.operators.facts import parse_sources
from stubatlas.scaling.skew import lookup_join
from stubatlas.scaling.windows import last_before, with_running_aggregates
from stubatlas.sources.storage import materialize

# The parsed parts required by ``find_broken_imports``.
IMPORT_CHECK_PARTS = ("imports+names", "bindings")
_MODULE_KEY = ["root_id", "module"]
_IMPORTED_NAME_KEY = [*FILE_KEY, "module", "name"]
# Markers for the two corpus states: before and after the edits.
_BEFORE, _AFTER = "-", "+"


def find_function_changes(files: DataFrame, edits: DataFrame) -> DataFrame:
    """Return one row per edit and function whose syntax differs from the file's previous parseable version.

    ``change`` is added, removed, filled or modified. An edit is ``off_task`` if an attempt changed a function that
    was already finished. The parsing task emits function digests only, not source text.
    """
    edits = edits.filter(is_python_path("path"))
    snapshot = snapshot_to_versions(
        filter_python_sources(files).join(
            edits.select(*FILE_KEY).distinct(), FILE_KEY, "left_semi"
        )
    )
    sources = snapshot.unionByName(edits, allowMissingColumns=True)
    sources = sources.withColumn(
        "content", when(col("is_delete"), "").otherwise(col("content"))
    )
    parsed = parse_sources(
        sources, "definitions", keep=[*FILE_KEY, *VERSION_ORDER, "attempt_id"]
    )
    versions = parsed.filter(col("status") == "ok").drop("status", "error").distinct()
    versions = with_running_aggregates(
        versions, FILE_KEY, VERSION_ORDER, earlier=last_before(col("definitions"))
    )
    edit_key = ["edit_id", *FILE_KEY, "attempt_id"]
    diff_sides = posexplode(array("earlier", "definitions")).alias("is_new", "defs")
    definitions = (
        versions.filter(isnotnull("edit_id"))
        .select(*edit_key, diff_sides)
        .select(*edit_key, "is_new", inline("defs"))
    )

    def aggregate_function_state(is_new: int) -> Column:
        matches_side = col("is_new") == is_new
        outermost_def = when(
            matches_side & isnotnull("digest"), struct("line", "digest")
        )
        digests = sort_array(collect_list(outermost_def))["digest"]
        return struct(
            digests.alias("digests"),
            bool_or(matches_side & is_stub(col("def"))).alias("is_unfinished"),
        )

    by_function = definitions.withColumn(
        "def", struct("name", "is_async", "raised_calls")
    ).groupBy(*edit_key, "function")
    changed = by_function.agg(
        aggregate_function_state(0).alias("old"),
        aggregate_function_state(1).alias("new"),
    ).filter("old.digests != new.digests")
    existed = size("old.digests") > 0
    was_unfinished = col("old.is_unfinished")
    change_type = (
        when(~existed, "added")
        .when(size("new.digests") == 0, "removed")
        .when(was_unfinished & ~col("new.is_unfinished"), "filled")
        .otherwise("modified")
    )
    off_task = (isnotnull("attempt_id") & existed & ~was_unfinished).alias("off_task")
    return changed.select(
        "edit_id",
        "function",
        *FILE_KEY,
        "attempt_id",
        change_type.alias("change"),
        off_task,
    )


def _resolve_star_imports(
    star_imports: DataFrame, bindings: DataFrame, unresolved: DataFrame
) -> DataFrame:
    """Find the unresolved (root_id, dep_path, name) entries that are provided by transitive star imports.

    Only the requested names are propagated, starting from the files that bind them.
    """
    graph = Graph.from_edges(star_imports.select(*EDGE_KEY).distinct())
    requested = (
        unresolved.filter(~col("name").startswith("_"))
        .select(*DEPENDENCY_KEY, "name")
        .distinct()
        .toDF(*FILE_KEY, "channel")
    )
    requested = materialize(
        lookup_join(requested, graph.edges.select(*FILE_KEY), FILE_KEY, "left_semi")
    )
    seeds = lookup_join(
        bindings.toDF(*FILE_KEY, "channel"), graph.nodes, FILE_KEY, "left_semi"
    )
    seeds = lookup_join(
        seeds, requested.drop("path").distinct(), ["root_id", "channel"], "left_semi"
    )
    resolved = propagate(
        graph.reversed(),
        seeds.withColumn("value", lit(0)),
        MIN_VALUE,
        requested.select(*FILE_KEY).distinct(),
    )
    return resolved.select(*FILE_KEY, "channel").toDF(*DEPENDENCY_KEY, "name")


def _extract_from_imports(versions: DataFrame) -> DataFrame:
    """Return one row per from-import in each file version, with its absolute ``module`` and its ``names``."""
    statements = versions.select(*FILE_KEY, "is_edit", inline("imports")).filter(
        "is_from"
    )
    module = resolve_relative_import("path", col("module"), col("level")).alias(
        "module"
    )
    return statements.select(*FILE_KEY, "is_edit", module, "names")


def _build_module_versions(versions: DataFrame) -> DataFrame:
    """Return each distinct file version with its exports and the corpus ``states`` it belongs to.

    A module name ``is_contested`` if several paths share it, ``is_gone`` if no file has it after the edits, and
    ``is_starred`` if any file imports ``*`` from it. All flags are computed with one shuffle by module name.
    """
    is_edit = col("is_edit")
    is_ok = col("status") == "ok"
    has_stars = array_contains(flatten("imports.names"), "*").alias("has_stars")
    exports = versions.select(
        *FILE_KEY, "is_edit", "is_delete", is_ok.alias("is_ok"), "bindings", has_stars
    )
    by_module = exports.withColumn("module", module_name("path")).repartition(
        *_MODULE_KEY
    )
    module_versions = by_module.groupBy(
        *_MODULE_KEY, "path", "is_edit", "is_delete"
    ).agg(
        flatten(collect_set("bindings")).alias("bindings"),
        bool_or("has_stars").alias("has_stars"),
        bool_or("is_ok").alias("is_sound"),
        bool_or(~col("is_ok")).alias("is_broken"),
    )
    module_window = Window.partitionBy(*_MODULE_KEY)
    file_window = Window.partitionBy(*_MODULE_KEY, "path")
    is_current = when(is_edit, ~col("is_delete")).otherwise(
        ~bool_or(is_edit).over(file_window)
    )
    module_versions = module_versions.withColumn("is_current", is_current).withColumns(
        {
            "states": array_compact(
                array(when(~is_edit, _BEFORE), when(col("is_current"), _AFTER))
            ),
            "is_contested": F.min("path").over(module_window)
            != F.max("path").over(module_window),
            "is_gone": ~bool_or("is_current").over(module_window),
        }
    )
    star_imports = _extract_from_imports(versions).filter(array_contains("names", "*"))
    star_imported_modules = star_imports.select(
        *_MODULE_KEY, lit(True).alias("is_starred")
    ).distinct()
    return module_versions.filter(size("states") > 0).join(
        star_imported_modules.hint("merge"), _MODULE_KEY, "left"
    )


def _resolve_module_owners(module_versions: DataFrame) -> DataFrame:
    """Resolve each module name to its file in the given ``states``. ``dep_path`` is null for deleted modules."""
    owners = [module_versions.filter(~col("is_contested"))]
    for state in (_BEFORE, _AFTER):
        candidates = module_versions.filter(
            col("is_contested") & array_contains("states", state)
        )
        owners.append(
            candidates.join(module_index(candidates), FILE_KEY, "left_semi").withColumn(
                "states", lit([state])
            )
        )
    deleted = module_versions.filter("is_gone").select(
        *_MODULE_KEY, lit([_AFTER]).alias("states"), array().alias("bindings")
    )
    owners = union_all([*owners, deleted]).withColumnRenamed("path", "dep_path")
    return owners.select(
        *_MODULE_KEY,
        "dep_path",
        "states",
        "bindings",
        "has_stars",
        "is_sound",
        "is_broken",
    )


def _explode_states(df: DataFrame) -> DataFrame:
    """Explode ``states`` and prefix root_id with the state marker, so each state is treated as a separate root."""
    df = df.withColumn("state", explode("states")).drop("states")
    return df.withColumn("root_id", concat("state", "root_id"))


def _find_unbound_imports(versions: DataFrame, owners: DataFrame) -> DataFrame:
    """Find, per state, the imported names (including ``*``) that the target module does not bind directly."""
    # The hint stops Spark from broadcasting the exploded imports, which it estimates at their materialized size.
    imports = lookup_join(
        _extract_from_imports(versions), owners.hint("merge"), _MODULE_KEY
    ).withColumn("name", explode("names"))
    unbound = imports.filter(~array_contains("bindings", col("name"))).drop(
        "bindings", "names"
    )
    edited = versions.filter("is_edit").select(*FILE_KEY, lit(True).alias("is_edited"))
    is_edit = col("is_edit")
    importer_in_state = when(col("state") == _BEFORE, ~is_edit).otherwise(
        is_edit | isnull("is_edited")
    )
    return (
        _explode_states(unbound.join(edited, FILE_KEY, "left"))
        .filter(importer_in_state)
        .drop("is_edit", "is_edited")
    )


def _find_failing_imports(versions: DataFrame) -> DataFrame:
    """Find the names that fail to import in the materialized ``versions``, with their ``problem`` and ``state``."""
    module_versions = materialize(_build_module_versions(versions))
    unbound = materialize(
        _find_unbound_imports(versions, _resolve_module_owners(module_versions))
    )
    bindings = _explode_states(module_versions.filter("is_starred")).select(
        *FILE_KEY, explode("bindings")
    )
    is_star = col("name") == "*"
    is_parseable = col("is_sound")
    may_be_reexported = equal_null(col("has_stars") & ~is_star, lit(True))
    unresolved = unbound.filter(may_be_reexported)
    reexported = _resolve_star_imports(
        unbound.filter(is_parseable & is_star), bindings, unresolved
    )
    failing = unbound.filter(~may_be_reexported).unionByName(
        lookup_join(unresolved, reexported, [*DEPENDENCY_KEY, "name"], "left_anti")
    )
    problem = (
        when(isnull("dep_path"), "module_gone")
        .when(is_parseable & ~is_star, "name_missing")
        .when(col("is_broken"), "module_broken")
    )
    return failing.select(
        *_IMPORTED_NAME_KEY, "state", problem.alias("problem")
    ).filter(isnotnull("problem"))


def find_broken_imports(snapshot: DataFrame, edits: DataFrame) -> DataFrame:
    """Find the from-imports that fail after the edits, each with its ``problem`` and an ``is_new`` flag.

    ``snapshot`` holds the ``IMPORT_CHECK_PARTS`` of all Python files and may contain duplicates. The problem is
    module_gone, module_broken or name_missing. The before and after states are checked in a single pass: each file
    version is processed once, and only names that the target module does not bind are resolved in both states.
    """
    latest = latest_versions(edits_to_versions(edits.filter(is_python_path("path"))))
    is_delete = coalesce("is_delete", lit(True))
    latest = latest.withColumns(
        {"is_delete": is_delete, "content": when(~is_delete, col("content"))}
    )
    edited = parse_sources(
        latest, *IMPORT_CHECK_PARTS, keep=[*FILE_KEY, "is_delete"]
    ).withColumn("is_edit", lit(True))
    baseline = snapshot.withColumns({"is_delete": lit(False), "is_edit": lit(False)})
    failing = _find_failing_imports(
        materialize(baseline.unionByName(edited).drop("error"))
    )

    is_current = col("state") == _AFTER
    merged = failing.groupBy(
        substr("root_id", lit(2)).alias("root_id"), "path", "module", "name"
    ).agg(
        F.max(when(is_current, col("problem"))).alias("problem"),
        bool_and(is_current).alias("is_new"),
    )
    return merged.filter(isnotnull("problem"))


def compute_planned_file_states(
    stub_files: DataFrame, edits: DataFrame, attempted_files: DataFrame
) -> DataFrame:
    """Compute each planned file's ``state`` after the edits (finished, unfinished or lost) and ``is_claimed`` flag.

    Only each planned file's latest version is parsed. ``attempted_files`` flags those an attempt reported as finished.
    """
    planned = materialize(stub_files.select(*FILE_KEY, "library_path"))
    latest = latest_versions(edits_to_versions(edits)).join(
        planned, FILE_KEY, "left_semi"
    )
    is_deleted_or_invalid = col("is_delete") | (col("status") != "ok")
    state = (
        when(is_deleted_or_invalid, "lost")
        .when(exists("functions", is_stub), "unfinished")
        .otherwise("finished")
    )
    file_states = parse_sources(
        latest, "functions", keep=[*FILE_KEY, "is_delete"]
    ).select(*FILE_KEY, state.alias("state"))
    claims = attempted_files.select(*FILE_KEY, col("is_finished").alias("is_claimed"))
    joined = planned.join(file_states, FILE_KEY, "left").join(claims, FILE_KEY, "left")
    return joined.fillna({"state": "unfinished", "is_claimed": False})


def evaluate_acceptance(
    file_states: DataFrame, suite_runs: DataFrame, edits: DataFrame
) -> DataFrame:
    """Return each planned library's file state and claim counts, latest suite run and ``accepted`` flag.

    A library is accepted if all its files are finished and that run passed and is not ``stale`` (followed by an edit).
    """
    is_finished = col("state") == "finished"
    counts = file_states.groupBy(*LIBRARY_KEY).agg(
        count("*").alias("n_planned"),
        *(
            count_if(col("state") == name).alias(f"n_{name}")
            for name in ("finished", "unfinished", "lost")
        ),
        count_if("is_claimed").alias("n_claimed"),
        count_if(col("is_claimed") & ~is_finished).alias("n_false_claims"),
    )
    last_edits = (
        explode_ancestor_paths(edits)
        .groupBy(*LIBRARY_KEY)
        .agg(F.max("edited_at").alias("edited_at"))
    )
    stale = when(
        isnotnull("started_at"),
        equal_null(col("edited_at") > col("started_at"), lit(True)),
    )
    accepted = (
        (col("n_finished") == col("n_planned")) & (col("verdict") == "passed") & ~stale
    )
    joined = counts.join(suite_runs, LIBRARY_KEY).join(last_edits, LIBRARY_KEY, "left")
    return joined.select(
        *counts.columns,
        "verdict",
        "summary",
        stale.alias("stale"),
        accepted.alias("accepted"),
    )
