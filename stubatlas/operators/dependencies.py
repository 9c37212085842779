"""Build the file dependency graph. Names are resolved by equi-joins within each workspace."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_prepend,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    left,
    length,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from stubatlas.frames import union_all
from stubatlas.functions.modules import (
    to_dotted_name,
    get_imported_modules,
    module_name,
    resolve_relative_import,
    top_package,
)
from stubatlas.functions.paths import base_name, segments
from stubatlas.graph.model import join_edge_endpoints
from stubatlas.keys import DEPENDENCY_KEY, EDGE_KEY, FILE_KEY, LIBRARY_KEY, ROOT_KEY
from stubatlas.operators.discovery import filter_in_any_library, join_libraries
from stubatlas.scaling.skew import lookup_join
from stubatlas.sources.storage import materialize

_MODULE_KEY = ["root_id", "fqn"]
# 2**14 registers give a standard error below 1%.
_NAME_SKETCH_BITS = 14


def module_index(sources: DataFrame) -> DataFrame:
    """Map each module name to its file. Name collisions resolve to the lexicographically greatest path."""
    files = sources.select(*FILE_KEY).distinct().withColumn("fqn", module_name("path"))
    return files.groupBy(*_MODULE_KEY).agg(
        F.max("path").alias("path"), count("*").alias("n_paths")
    )


def _get_module_paths(sources: DataFrame) -> DataFrame:
    """Return each module name with its file path as ``dep_path``."""
    return sources.groupBy("root_id", module_name("path").alias("fqn")).agg(
        F.max("path").alias("dep_path")
    )


def explode_names(files: DataFrame, names: Column | str) -> DataFrame:
    """Explode an array of names into one row per distinct file and name."""
    return files.select(*FILE_KEY, explode(names).alias("name")).distinct()


def extract_module_imports(facts: DataFrame) -> DataFrame:
    return explode_names(facts, get_imported_modules("path", "imports"))


def dependency_edges(modules: DataFrame, sources: DataFrame | None = None) -> DataFrame:
    """Resolve the ``names`` of deduplicated module summaries by exact module name, keeping self-loops and cycles.

    Names are resolved against the paths in ``sources``, which defaults to ``modules``.
    """
    names = modules.select(*FILE_KEY, explode("names").alias("fqn"))
    return lookup_join(
        names, _get_module_paths(modules if sources is None else sources), _MODULE_KEY
    ).select(*EDGE_KEY)


def library_dependencies(edges: DataFrame, file_libraries: DataFrame) -> DataFrame:
    """Aggregate file edges into cross-library dependencies and flag mutually dependent pairs."""
    cross_library_edges = join_edge_endpoints(
        edges, file_libraries.select(*FILE_KEY, "library_path")
    )
    cross_library_edges = cross_library_edges.filter(
        col("library_path") != col("dep_library_path")
    )
    pairs = cross_library_edges.groupBy(*LIBRARY_KEY, "dep_library_path").agg(
        count("*").alias("n_edges"),
        count_distinct("path").alias("n_importing_files"),
        count_distinct("dep_path").alias("n_imported_files"),
    )
    pair_window = Window.partitionBy(
        "root_id", sort_array(array("library_path", "dep_library_path"))
    )
    return pairs.withColumn("mutual", count("*").over(pair_window) == 2)


def count_external_packages(
    facts: DataFrame, files: DataFrame, libraries: DataFrame
) -> DataFrame:
    """Count the library files and roots that import each external package (one matching no path in their root)."""
    absolute_modules = F.filter("imports", lambda item: item["level"] == 0)["module"]
    packages = array_distinct(transform(absolute_modules, top_package)).alias(
        "packages"
    )
    importers = filter_in_any_library(facts.select(*FILE_KEY, packages), libraries)
    per_root = (
        importers.select(*ROOT_KEY, explode("packages").alias("package"))
        .groupBy(*ROOT_KEY, "package")
        .count()
    )
    path_segments = files.select("root_id", explode(segments("path")).alias("segment"))
    local = path_segments.select(
        "root_id", regexp_replace("segment", r"\.py\z", "").alias("package")
    ).distinct()
    external = per_root.join(local, ["root_id", "package"], "left_anti")
    return external.groupBy("package").agg(
        F.sum("count").alias("n_files"), count("*").alias("n_roots")
    )


def _with_search_paths(files: DataFrame, libraries: DataFrame) -> DataFrame:
    """Add ``search_paths``: module name prefixes for each library containing the file and its ``src`` directory."""
    files = files.withColumn(
        "folder", left("path", length("path") - length(base_name("path")))
    )
    folders = join_libraries(
        files.select("root_id", col("folder").alias("path")).distinct(),
        libraries.hint("merge"),
    )
    prefixes = array(
        *(
            concat(to_dotted_name("library_path"), lit(infix))
            for infix in (".", ".src.")
        )
    )
    by_folder = folders.groupBy("root_id", col("path").alias("folder"))
    search_paths = by_folder.agg(flatten(collect_list(prefixes)).alias("search_paths"))
    return lookup_join(files, search_paths, ["root_id", "folder"], "left").drop(
        "folder"
    )


def _filter_search_path_candidates(imports: DataFrame, sources: DataFrame) -> DataFrame:
    """Keep absolute imports whose top-level package is a non-leading part of a module name in the same root.

    Other imports, such as standard library ones, cannot resolve to a module under any search path prefix.
    """
    parts = split(module_name("path"), r"\.")
    nested = sources.select(
        *ROOT_KEY, explode(F.slice(parts, 2, size(parts))).alias("package")
    ).distinct()
    absolute = imports.filter(col("import.level") == 0).withColumn(
        "package", top_package("import.module")
    )
    return lookup_join(
        absolute, nested.hint("merge"), [*ROOT_KEY, "package"], "left_semi"
    ).select(*imports.columns)


def resolve_import_targets(
    facts: DataFrame, sources: DataFrame, libraries: DataFrame
) -> DataFrame:
    """Return every file an import may load: root_id, path, ``import``, dep_path, is_exact. Reads ``facts`` twice.

    Resolution is broader than in ``dependency_edges``: it also tries the full name of a plain import, imported names
    as submodules, package ``__init__`` files, and each containing library and its ``src`` as a search path.
    ``is_exact`` flags targets that need none of these, which ``dependency_edges`` therefore also finds.
    The import's ``names`` lists the names imported from that file, and is empty if the file is bound as a module.
    """
    import_col = col("import")
    module = resolve_relative_import("path", import_col["module"], import_col["level"])
    submodules = transform(
        import_col["names"],
        lambda name: concat_ws(".", nullif("module", lit("")), name),
    )
    imports = facts.select(*FILE_KEY, explode("imports").alias("import"))
    search_path_imports = _with_search_paths(
        materialize(_filter_search_path_candidates(imports, sources)), libraries
    )
    prefixed = search_path_imports.select(
        *FILE_KEY, "import", explode("search_paths").alias("prefix")
    )
    candidates = (
        imports.withColumn("prefix", lit(""))
        .unionByName(prefixed)
        .withColumn("module", module)
    )
    exploded = candidates.filter(isnotnull("module")).select(
        *FILE_KEY,
        "import",
        "prefix",
        posexplode(array_prepend(submodules, col("module"))).alias("index", "name"),
    )
    is_module = col("index") == 0
    candidate_names = exploded.select(
        *FILE_KEY,
        import_col.withField(
            "names", when(is_module, import_col["names"]).otherwise(array())
        ).alias("import"),
        concat("prefix", "name").alias("name"),
        (
            is_module
            & (col("prefix") == "")
            & (import_col["is_from"] | ~col("name").contains("."))
        ).alias("is_exact"),
    )
    importable_names = array_distinct(
        array("fqn", regexp_replace("fqn", r"\.__init__\z", ""))
    )
    module_paths = _get_module_paths(sources).select(
        *DEPENDENCY_KEY, explode(importable_names).alias("name")
    )
    # Force a sort-merge join: both sides are exploded, which Spark's broadcast size estimate does not account for.
    targets = lookup_join(
        candidate_names, module_paths.hint("merge"), ["root_id", "name"]
    )
    is_exact = col("is_exact") & (col("name") == module_name("dep_path"))
    return targets.select(*FILE_KEY, "import", "dep_path", is_exact.alias("is_exact"))


def filter_dependency_edges(targets: DataFrame, modules: DataFrame) -> DataFrame:
    """Keep the stored import targets that are ``dependency_edges`` of ``modules``, without resolving other names."""
    target_names = targets.groupBy(*FILE_KEY).agg(
        collect_set(module_name("dep_path")).alias("wanted")
    )
    importers = modules.join(target_names.hint("merge"), FILE_KEY).withColumn(
        "names", array_intersect("names", "wanted")
    )
    return dependency_edges(importers, targets.select(*DEPENDENCY_KEY).toDF(*FILE_KEY))


def missed_dependencies(targets: DataFrame, edges: DataFrame) -> DataFrame:
    return targets.select(*EDGE_KEY).distinct().join(edges, EDGE_KEY, "left_anti")


def approx_distinct_names(modules: DataFrame) -> DataFrame:
    """Count uses and estimate distinct dependency names per root, and corpus-wide by merging the HLL sketches."""
    # Hash names first so that the empty name is counted; the sketch ignores empty strings.
    uses = modules.select(*ROOT_KEY, explode("names").alias("name"))
    per_root = uses.groupBy(*ROOT_KEY).agg(
        count("*").alias("n_uses"),
        hll_sketch_agg(xxhash64("name"), _NAME_SKETCH_BITS).alias("sketch"),
    )
    corpus = per_root.agg(
        F.sum("n_uses").alias("n_uses"), hll_union_agg("sketch").alias("sketch")
    )
    rollup = union_all(
        [
            per_root.withColumn("grain", lit("root")),
            corpus.withColumn("grain", lit("all")),
        ]
    )
    return rollup.select(
        "grain", *ROOT_KEY, "n_uses", hll_sketch_estimate("sketch").alias("n_names")
    ).fillna(0)
