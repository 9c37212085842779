"""User-configurable settings and their defaults."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

# Prompt template for the coding assistant. The placeholders are the file's library-relative path and its stub names.
TASK_TEMPLATE = "Implement the following functions in %s: %s"


@dataclass(frozen=True)
class Exclusions:
    """Paths excluded from discovery. Defaults to virtual environments, build output and packaging files."""

    # Library discovery skips everything under directories with these names.
    library_dirs: tuple[str, ...] = (".venv", "venv", "env", ".env", "site-packages")
    # Library files are excluded by exact base name, by path segment, or by a glob on the base name.
    names: tuple[str, ...] = (
        "__init__.py",
        "__main__.py",
        "conftest.py",
        "setup.py",
        "setup.cfg",
        "requirements.txt",
        "requirements.extra.txt",
        "README.md",
    )
    dirs: tuple[str, ...] = (
        "build",
        "dist",
        "__pycache__",
        "venv",
        ".venv",
        "env",
        ".env",
    )
    globs: tuple[str, ...] = (
        "*.egg-info",
        "build",
        "dist",
        "__pycache__",
        "venv",
        ".venv",
        "env",
        ".env",
    )


@dataclass(frozen=True)
class ScanScope:
    """The filesystem directories to scan. Defaults to all."""

    # Names of the workspace directories to include. If empty, all are included.
    workspaces: tuple[str, ...] = ()
    # Directories with these names are listed but not traversed, e.g. to avoid reading .git or .venv.
    skip_dirs: tuple[str, ...] = ()


@dataclass(frozen=True)
class RiskRule:
    """A file risks a circular import if its ``from`` imports under ``prefix`` contain every substring."""

    prefix: str = "minitorch"
    substrings: tuple[str, ...] = ("tensor_functions", "tensor")


@dataclass(frozen=True)
class ImportLine:
    """The top-level import that the rewrite jobs remove or move into the functions that use it."""

    module: str = ".tensor"
    symbol: str = "Tensor"

    @property
    def text(self) -> str:
        return f"from {self.module} import {self.symbol}"


@dataclass(frozen=True)
class TaskLimit:
    """A Spark config setting that limits the workload per task. Larger workloads are split further, never dropped."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum nodes plus edges held in memory per task. Larger graphs are partitioned into blocks.
GRAPH_ROWS_PER_TASK = TaskLimit("spark.stubatlas.graphRowsPerTask", 1_000_000)
# Maximum search cost per task (searches times traversable edges). Above it, a graph's searches are split across tasks.
SEARCH_STEPS_PER_TASK = TaskLimit("spark.stubatlas.searchStepsPerTask", 2_000_000)
# Maximum rows per group that a single task sorts for a running aggregate. Larger groups are range-partitioned.
WINDOW_ROWS_PER_TASK = TaskLimit("spark.stubatlas.windowRowsPerTask", 250_000)
# Maximum directory entries a task lists before its unvisited directories are redistributed to other tasks.
LISTED_ENTRIES_PER_TASK = TaskLimit("spark.stubatlas.listedEntriesPerTask", 50_000)
