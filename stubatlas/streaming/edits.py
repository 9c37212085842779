"""Live tables over a stream of file edits. Only the incoming content is parsed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, when

from stubatlas.functions.definitions import get_stub_names
from stubatlas.functions.paths import is_python_path
from stubatlas.keys import FILE_KEY
from stubatlas.operators.discovery import (
    join_libraries,
    find_outermost_libraries,
    filter_python_sources,
)
from stubatlas.operators.edits import (
    VERSION_ORDER,
    latest_versions,
    snapshot_to_versions,
)
from stubatlas.operators.facts import parse_sources
from stubatlas.operators.stubs import may_contain_stubs
from stubatlas.sources.keyed_table import KeyedTable
from stubatlas.sources.storage import materialize
from stubatlas.sources.tables import Output
from stubatlas.streaming.live import LiveTable, append_to, upsert_into


def _build_stub_rows(versions: DataFrame) -> DataFrame:
    """Extract each version's stub names. A version without stubs becomes a tombstone that supersedes older versions."""
    sources = versions.withColumn(
        "content", when(~col("is_delete") & may_contain_stubs(), col("content"))
    )
    parsed = parse_sources(sources, "functions", keep=[*FILE_KEY, *VERSION_ORDER])
    stubs = parsed.select(
        *FILE_KEY, get_stub_names("functions").alias("functions"), *VERSION_ORDER
    )
    return stubs.withColumn("is_delete", size("functions") == 0)


def stub_files(files: DataFrame, edits: DataFrame, output: Output) -> LiveTable:
    """Maintain a table of the files whose current version has stubs, initialized from the ``files`` snapshot."""
    table = KeyedTable(
        output.spark, output.location("live_stub_files"), FILE_KEY, VERSION_ORDER
    )
    snapshot = snapshot_to_versions(
        filter_python_sources(files).filter(may_contain_stubs())
    )
    table.create(
        lambda: _build_stub_rows(snapshot).filter(~col("is_delete")).distinct()
    )
    incoming = _build_stub_rows(edits.filter(is_python_path("path")))
    writer = upsert_into(incoming, output, "live_stub_files", table, latest_versions)
    return LiveTable(output.spark, [writer], lambda: table.read().drop("edited_at"))


def broken_edits(libraries: DataFrame, edits: DataFrame, output: Output) -> LiveTable:
    """Append one alert for each edit that leaves a library's Python file unreadable or unparsable."""
    sources = edits.filter(~col("is_delete") & is_python_path("path"))
    invalid = parse_sources(
        sources, keep=["edit_id", *FILE_KEY, "attempt_id", "edited_at"]
    ).filter(col("status") != "ok")
    # Materialize the static side of the join to avoid recomputing it for every micro-batch.
    alerts = join_libraries(invalid, materialize(find_outermost_libraries(libraries)))
    alerts = alerts.select(
        "edit_id", *FILE_KEY, "library_path", "attempt_id", "edited_at", "status"
    )
    return append_to(alerts.dropDuplicates(["edit_id"]), output, "broken_edits")
