"""Change tracking: latest file versions, table diffs and stub history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count_if,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from stubatlas.frames import union_all
from stubatlas.functions.definitions import get_stub_names
from stubatlas.functions.instants import to_utc_date
from stubatlas.functions.paths import is_python_path
from stubatlas.keys import FILE_KEY, ROOT_KEY
from stubatlas.operators.discovery import filter_python_sources
from stubatlas.operators.facts import parse_sources
from stubatlas.operators.stubs import may_contain_stubs
from stubatlas.scaling.windows import (
    first_after,
    last_before,
    sum_before,
    with_running_aggregates,
)

# Sort key for a file's versions. Both columns are null for the snapshot, so it sorts first.
VERSION_ORDER = ["edited_at", "edit_id"]
_VERSION_COLUMNS = [
    *FILE_KEY,
    "is_dir",
    "content",
    "read_error",
    "is_delete",
    *VERSION_ORDER,
]


def snapshot_to_versions(files: DataFrame) -> DataFrame:
    """Convert snapshot rows to the version schema shared with edits."""
    edit_defaults = {
        "is_delete": lit(False),
        "edited_at": lit(None).cast("timestamp"),
        "edit_id": lit(None).cast("long"),
    }
    return files.withColumns(edit_defaults).select(*_VERSION_COLUMNS)


def edits_to_versions(edits: DataFrame) -> DataFrame:
    return edits.withColumn("is_dir", lit(False)).select(*_VERSION_COLUMNS)


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each path, including deletes. Each task shuffles only one row per path."""
    value_cols = [name for name in versions.columns if name not in FILE_KEY]
    latest = versions.groupBy(*FILE_KEY).agg(
        max_by(struct(*value_cols), struct(*VERSION_ORDER)).alias("row")
    )
    return latest.select(*FILE_KEY, "row.*")


def diff_by_key(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys whose rows differ, with the new values, the old values as ``old_*``, and ``change``.

    ``change`` is added, removed or changed. Values are null on the side that has no row.
    """
    value_cols = [name for name in new.columns if name not in keys]
    before = old.select(
        *keys,
        *(col(name).alias(f"old_{name}") for name in value_cols),
        lit(True).alias("in_old"),
    )
    joined = before.join(new.withColumn("in_new", lit(True)), keys, "full")
    change_type = when(isnull("in_old"), "added").when(isnull("in_new"), "removed")
    for name in value_cols:
        change_type = change_type.when(~equal_null(name, f"old_{name}"), "changed")
    return (
        joined.withColumn("change", change_type)
        .filter(isnotnull("change"))
        .drop("in_old", "in_new")
    )


def build_stub_events(files: DataFrame, edits: DataFrame) -> DataFrame:
    """Emit an event each time a function becomes or stops being a stub; ``closed_by`` is null for open events."""
    snapshot = snapshot_to_versions(
        filter_python_sources(files).filter(may_contain_stubs())
    )
    sources = snapshot.unionByName(
        edits_to_versions(edits).filter(is_python_path("path"))
    )
    facts = parse_sources(
        sources, "functions", keep=[*FILE_KEY, *VERSION_ORDER, "is_delete"]
    )
    close_reason = (
        when(col("is_delete"), "deleted")
        .when(col("status") != "ok", "broken")
        .otherwise("resolved")
    )
    stubs = when(col("is_delete"), array()).otherwise(get_stub_names("functions"))
    versions = facts.select(
        *FILE_KEY, *VERSION_ORDER, close_reason.alias("ending"), stubs.alias("stubs")
    ).distinct()
    versions = with_running_aggregates(
        versions, FILE_KEY, VERSION_ORDER, earlier=last_before(col("stubs"))
    )
    previous_stubs = coalesce("earlier", array())
    opened = array_except("stubs", previous_stubs)
    closed = array_except(previous_stubs, "stubs")
    changes = versions.select(
        *FILE_KEY,
        *VERSION_ORDER,
        "ending",
        posexplode(array(opened, closed)).alias("side", "names"),
    )
    closed_by = when(col("side") == 1, col("ending")).alias("closed_by")
    return changes.select(
        *FILE_KEY, *VERSION_ORDER, closed_by, explode("names").alias("function")
    )


def stub_lifetimes(events: DataFrame) -> DataFrame:
    """Return one row per continuous interval in which a function was a stub, with its start, end and close reason."""
    is_open_event = isnull("closed_by")
    intervals = with_running_aggregates(
        events,
        [*FILE_KEY, "function"],
        VERSION_ORDER,
        earlier_spells=sum_before(is_open_event.cast("int")),
        end=first_after(
            when(
                ~is_open_event, struct(col("edited_at").alias("closed_at"), "closed_by")
            )
        ),
    )
    interval_number = (col("earlier_spells") + 1).cast("int").alias("spell")
    return intervals.filter(is_open_event).select(
        *FILE_KEY,
        "function",
        interval_number,
        col("edited_at").alias("opened_at"),
        "end.*",
    )


def compute_stub_burndown(events: DataFrame, edits: DataFrame) -> DataFrame:
    """Count the stubs opened, resolved, lost and still open per root, for each UTC day with an edit."""
    changes = events.select(
        *ROOT_KEY, "edited_at", coalesce("closed_by", lit("opened")).alias("change")
    )
    change_type = col("change")
    daily_counts = (
        union_all([changes, edits.select(*ROOT_KEY, "edited_at")])
        .groupBy(*ROOT_KEY, to_utc_date("edited_at").alias("day"))
        .agg(
            count_if(change_type == "opened").alias("n_opened"),
            count_if(change_type == "resolved").alias("n_resolved"),
            count_if(change_type.isin("deleted", "broken")).alias("n_lost"),
        )
    )
    # Snapshot stubs have a null day, which sorts first and seeds the running total.
    net_change = col("n_opened") - col("n_resolved") - col("n_lost")
    n_open = F.sum(net_change).over(Window.partitionBy(*ROOT_KEY).orderBy("day"))
    return daily_counts.withColumn("n_open", n_open).filter(isnotnull("day"))
