"""Exclude files by base name, directory or glob, using either arguments or a table of per-workspace rules."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    inline,
    isnotnull,
    isnull,
    lit,
    rlike,
    struct,
    transform,
    when,
)

from stubatlas.frames import union_all
from stubatlas.functions.globs import glob_to_regex, matches_any_glob
from stubatlas.functions.paths import base_name, has_segment, segments
from stubatlas.keys import FILE_KEY, ROOT_KEY
from stubatlas.scaling.tasks import map_rows
from stubatlas.settings import Exclusions

DEFAULT_RULE_SET = "standard"
# Rule kinds in order of precedence, which determines the rule reported when several match a file.
RULE_KINDS = ("name", "dir", "glob")


def exclude_names(files: DataFrame, names: Collection[str]) -> DataFrame:
    return files.filter(~base_name("path").isin(list(names)))


def exclude_dirs(files: DataFrame, dirs: Collection[str]) -> DataFrame:
    """Drop paths with a segment in ``dirs``. Only the root-relative path is checked, not the root's own location."""
    return files.filter(~has_segment("path", dirs))


def exclude_globs(files: DataFrame, globs: Collection[str]) -> DataFrame:
    return files.filter(~matches_any_glob(base_name("path"), globs))


def is_excluded_name(path: Column | str, exclusions: Exclusions) -> Column:
    return base_name(path).isin(list(exclusions.names)) | matches_any_glob(
        base_name(path), exclusions.globs
    )


def apply_exclusions(
    files: DataFrame, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    return exclude_dirs(files, exclusions.dirs).filter(
        ~is_excluded_name("path", exclusions)
    )


def apply_exclusion_rules(
    files: DataFrame, workspaces: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return each distinct file with its workspace's rule_set and the kind and id of the first matching rule.

    Each file's base name and path segments are exploded into join keys, so name and directory rules match by
    equi-join regardless of their number. Only the globs in the file's own rule set are evaluated individually.
    """
    file_rule_sets = (
        files.filter(~col("is_dir"))
        .select(*FILE_KEY)
        .join(workspaces.select(*ROOT_KEY, "rule_set"), ROOT_KEY, "left")
    )
    lookup_keys = concat(
        array(
            _build_lookup_key("name", base_name("path")),
            _build_lookup_key("glob", lit("")),
        ),
        transform(segments("path"), lambda segment: _build_lookup_key("dir", segment)),
    )
    exploded = (
        file_rule_sets.fillna({"rule_set": DEFAULT_RULE_SET})
        .select(*FILE_KEY, "rule_set", inline(lookup_keys))
        .alias("file")
    )
    join_condition = (
        (col("file.rule_set") == col("rule.rule_set"))
        & (col("file.kind") == col("rule.kind"))
        & (col("file.text") == col("rule.text"))
        & (isnull("regex") | rlike(base_name("path"), "regex"))
    )
    precedence = array_position(lit(list(RULE_KINDS)), col("rule.kind"))
    first_match = F.min(
        when(isnotnull("rule_id"), struct(precedence, "rule_id", "rule.kind"))
    )
    return (
        exploded.join(_compile_rules(rules).alias("rule"), join_condition, "left")
        .filter(isnotnull("rule_id") | (col("file.kind") == "name"))
        .groupBy(*FILE_KEY, "file.rule_set")
        .agg(
            first_match["kind"].alias("excluded_by"),
            first_match["rule_id"].alias("rule_id"),
        )
    )


def apply_workspace_rules(
    files: DataFrame, workspaces: DataFrame, rules: DataFrame
) -> DataFrame:
    """Drop rows that match one of their workspace's exclusion rules. Every row is treated as a file."""
    rule_results = apply_exclusion_rules(
        files.select(*FILE_KEY, lit(False).alias("is_dir")), workspaces, rules
    )
    return files.join(rule_results.filter(isnotnull("rule_id")), FILE_KEY, "left_anti")


def _build_lookup_key(kind: str, text: Column) -> Column:
    return struct(lit(kind).alias("kind"), text.alias("text"))


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Return the valid rules with their ``text`` join key; glob rules get an empty key and a ``regex``."""
    valid_rules = rules.filter(isnotnull("match_text")).select(
        "rule_id", "rule_set", "kind", "match_text"
    )
    is_glob = col("kind") == "glob"
    glob_rules = map_rows(
        valid_rules.filter(is_glob),
        ["match_text"],
        lambda glob: ("", glob_to_regex(glob)),
        "text string, regex string",
    )
    return union_all(
        [
            valid_rules.filter(~is_glob).withColumnRenamed("match_text", "text"),
            glob_rules,
        ]
    )
