"""Brute-force expected results for the jobs that ingest raw uploaded bytes."""

import io
from collections import Counter

from tests.brute_force.common import File, get_ancestor_paths, find_path_problems
from tests.brute_force.plans import CorpusAnswers


def decoded(entry) -> File:
    if entry.is_dir:
        return File(*entry[:3], None, None)
    if entry.raw_bytes is None:
        return File(*entry[:3], None, "why")
    try:
        return File(
            *entry[:3],
            io.TextIOWrapper(io.BytesIO(entry.raw_bytes), "utf-8").read(),
            None,
        )
    except UnicodeDecodeError:
        return File(*entry[:3], None, "why")


class UploadAnswers:
    def __init__(self, entries):
        self.entries = set(entries)
        path_problems = find_path_problems(self.entries)
        self.sound = [entry for entry in self.entries if not path_problems[entry[:2]]]

    def read_sources(self):
        return map(decoded, self.entries)

    def ingest_source_trees(self):
        ancestor_dirs = {
            File(e.root_id, parent, True, None, None)
            for e in self.sound
            for parent in get_ancestor_paths(e.path)
        }
        return ancestor_dirs | set(map(decoded, self.sound))

    def scan_tree(self):
        file_sizes = {
            e[:2]: len(e.raw_bytes)
            for e in self.sound
            if not e.is_dir and e.raw_bytes is not None
        }
        return [
            (*row[:3], file_sizes.get(row[:2])) for row in self.ingest_source_trees()
        ]

    def analyze_workspaces(self):
        corpus = CorpusAnswers(self.ingest_source_trees())
        rewrites = list(corpus.rewrite_risky_files())
        plan = list(CorpusAnswers(row[:5] for row in rewrites).work_plan())
        tables = [
            corpus.file_keys,
            corpus.libraries,
            corpus.test_report(),
            corpus.stub_report(),
        ]
        tables += [
            [row for row in rewrites if row[5] == "rewritten"],
            plan,
            {(row[0], row[3]) for row in plan},
        ]
        row_counts = [Counter(row[0] for row in table) for table in tables]
        for root in {entry.root_id for entry in self.entries}:
            yield root, *(counts_by_root[root] for counts_by_root in row_counts), (
                "planned" if row_counts[1][root] else "no_libraries"
            )
