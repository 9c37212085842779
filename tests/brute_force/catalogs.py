"""Reference implementations of jobs that need only the paths and contents of individual files."""

import ast
import hashlib
from collections import Counter
from fnmatch import fnmatchcase
from functools import cached_property
from itertools import count

from tests.brute_force import syntax
from tests.brute_force.common import (
    File,
    base,
    group_by,
    get_ancestor_paths,
    find_path_problems,
)

VIRTUALENV_DIRS = {".venv", "venv", "env", ".env", "site-packages"}
SKIPPED_DIRS = {"build", "dist", "__pycache__", "venv", ".venv", "env", ".env"}
SKIPPED_SOURCES = {"__init__.py", "__main__.py", "conftest.py", "setup.py"}
SKIPPED_NAMES = SKIPPED_SOURCES | {
    "setup.cfg",
    "requirements.txt",
    "requirements.extra.txt",
    "README.md",
}


def strip_library_prefix(path: str, library: str) -> str:
    return path[len(library) + 1 :]


class CatalogAnswers:
    def __init__(self, files, tables=None):
        self.copies = Counter(File(*row) for row in files)
        self.tables = tables
        self.file_keys = [row[:2] for row in self.copies if not row.is_dir]
        self.text = {
            row[:2]: row.content
            for row in self.copies
            if not row.is_dir and row.path.endswith(".py")
        }

    @cached_property
    def libraries(self) -> set[tuple]:
        return {
            (root, path)
            for root, path, _ in self.library_dirs()
            if not VIRTUALENV_DIRS & set(path.split("/"))
        }

    def containing(self, root: str, path: str) -> list[str]:
        return [
            parent
            for parent in get_ancestor_paths(path)
            if (root, parent) in self.libraries
        ]

    @cached_property
    def owner(self) -> dict[tuple, str]:
        return {
            (root, path): self.containing(root, path)[0]
            for root, _, path, _ in self.python_files()
        }

    @cached_property
    def unfinished(self) -> dict[tuple, list[str]]:
        return {
            key: syntax.stubs(self.text[key])
            for key in self.owner
            if syntax.stubs(self.text[key])
        }

    @cached_property
    def suite_files(self) -> dict[tuple, list]:
        tests_by_file = {
            key: syntax.find_test_functions(self.text[key])
            for key in self.owner
            if base(key[1]).startswith("test_")
        }
        return {key: tests for key, tests in tests_by_file.items() if tests}

    def library_dirs(self):
        directories = {
            (row.root_id, parent)
            for row in self.copies
            for parent in get_ancestor_paths(row.path)
        }
        directories |= {row[:2] for row in self.copies if row.is_dir}
        return [
            (root, path, base(path))
            for root, path in directories
            if path and (root, f"{path}/tests") in directories
        ]

    def find_libraries(self):
        return [(root, path, base(path)) for root, path in self.libraries]

    def top_level_libraries(self):
        return [(root, path) for root, path in self.libraries if "/" not in path]

    def exclude_names(self):
        return [key for key in self.file_keys if base(key[1]) not in SKIPPED_NAMES]

    def exclude_dirs(self):
        return [
            key for key in self.file_keys if not SKIPPED_DIRS & set(key[1].split("/"))
        ]

    def exclude_globs(self):
        return [
            key
            for key in self.file_keys
            if base(key[1]) not in SKIPPED_DIRS and not key[1].endswith(".egg-info")
        ]

    def apply_exclusion_rules(self):
        rule_set_by_root = {
            row.root_id: row.rule_set
            for row in self.tables["workspaces"]
            if row.rule_set is not None
        }
        matchers = {
            "name": lambda path, pattern: base(path) == pattern,
            "dir": lambda path, pattern: pattern in path.split("/"),
            "glob": lambda path, pattern: fnmatchcase(base(path), pattern),
        }
        rules = group_by(
            sorted(self.tables["exclusion_rules"]),
            lambda rule: (rule.rule_set, rule.kind),
        )
        for root, path in self.file_keys:
            rule_set = rule_set_by_root.get(root, "standard")
            matched_rules = (
                (kind, rule.rule_id)
                for kind, matches in matchers.items()
                for rule in rules[rule_set, kind]
                if rule.match_text is not None and matches(path, rule.match_text)
            )
            yield root, path, rule_set, *next(matched_rules, (None, None))

    def library_files(self):
        return [
            (root, lib, path, strip_library_prefix(path, lib))
            for root, path in self.file_keys
            for lib in self.containing(root, path)
        ]

    def python_files(self):
        included_keys = self.text.keys() & set(self.exclude_dirs())
        return [
            row
            for row in self.library_files()
            if (row[0], row[2]) in included_keys and base(row[2]) not in SKIPPED_SOURCES
        ]

    def owning_library(self):
        return [
            (
                *key,
                lib,
                base(lib),
                strip_library_prefix(key[1], lib),
                len(self.containing(*key)),
            )
            for key, lib in self.owner.items()
        ]

    def relative_path(self):
        return [
            (*key, lib, strip_library_prefix(key[1], lib))
            for key in self.file_keys
            for lib in self.containing(*key)[:1]
        ]

    def validate_corpus(self):
        path_problems = find_path_problems(self.copies)
        for row, n_copies in self.copies.items():
            state = (row.is_dir, row.content is not None, row.read_error is not None)
            content_problems = {
                "directory_with_content": state[:2] == (True, True),
                "no_content_no_error": state == (False, False, False),
                "content_and_error": state == (False, True, True),
            }
            for problem in path_problems[row[:2]] + [
                name for name, applies in content_problems.items() if applies
            ]:
                yield *row[:2], problem, n_copies

    def parse_corpus(self):
        status_counts = Counter(
            (root, syntax.get_parse_status(text))
            for (root, _), text in self.text.items()
        )
        return [(*key, n_files) for key, n_files in status_counts.items()]

    def source_facts(self):
        for key, text in self.text.items():
            top_level = syntax.parsed(text)[1].body
            functions = [
                (
                    f.name,
                    f.lineno,
                    f in top_level,
                    isinstance(f, ast.AsyncFunctionDef),
                    syntax.raised_calls(f),
                )
                for f in syntax.sort_by_position(
                    syntax.nodes(text, syntax.FUNCTION_DEF_TYPES)
                )
            ]
            classes = [
                (c.name, c.lineno, syntax.get_simple_base_names(c))
                for c in syntax.sort_by_position(syntax.nodes(text, ast.ClassDef))
            ]
            imports = [item[:3] for item in syntax.parse_imports(text)]
            yield *key, syntax.get_parse_status(
                text
            ), functions, classes, imports, sorted(syntax.get_used_names(text))

    def stub_functions(self):
        for key, text in self.text.items():
            class_name_by_member = {
                child: node.name
                for node in syntax.nodes(text, ast.ClassDef)
                for child in node.body
            }
            yield from (
                (*key, node.lineno, node.name, class_name_by_member.get(node))
                for node in syntax.stub_defs(text)
            )

    def placeholder_functions(self):
        for key in self.owner:
            for node in set(
                syntax.nodes(self.text[key], syntax.FUNCTION_DEF_TYPES)
            ) - set(syntax.stub_defs(self.text[key])):
                if kind := syntax.classify_placeholder(node):
                    yield *key, node.lineno, node.name, kind

    def stubs_by_file(self):
        return [(*key, names) for key, names in self.unfinished.items()]

    def all_stub_files(self):
        return [(*key, self.owner[key]) for key in self.unfinished]

    def stub_report(self):
        return [
            (root, lib, strip_library_prefix(path, lib), base(lib), ", ".join(names))
            for (root, path), names in self.unfinished.items()
            for lib in self.containing(root, path)
        ]

    def stub_catalog(self):
        for (root, lib), rows in group_by(
            self.stub_report(), lambda row: row[:2]
        ).items():
            files = sorted((row[2], row[4].split(", ")) for row in rows)
            yield root, lib, base(lib), files, len(files), sum(
                len(names) for _, names in files
            )

    def candidate_test_files(self):
        for root, lib, path, rel_path in self.python_files():
            if base(path).startswith("test_"):
                text = self.text[root, path]
                yield root, lib, path, rel_path, bool(
                    syntax.find_test_functions(text)
                    or syntax.find_testcase_classes(text)
                )

    def files_with_tests(self):
        return [row[:4] for row in self.candidate_test_files() if row[4]]

    def testcase_classes(self):
        for key, text in self.text.items():
            yield from (
                (*key, c.lineno, c.name, len(syntax.filter_test_functions(c.body)))
                for c in syntax.find_testcase_classes(text)
            )

    def class_tests(self):
        for root, lib, path, rel_path in self.files_with_tests():
            for test_class in syntax.find_testcase_classes(self.text[root, path]):
                yield from (
                    (root, lib, rel_path, t.lineno, test_class.name, t.name)
                    for t in syntax.filter_test_functions(test_class.body)
                )

    def function_tests(self):
        for root, lib, path, rel_path in self.files_with_tests():
            text = self.text[root, path]
            top_level = syntax.parsed(text)[1].body
            yield from (
                (root, lib, rel_path, t.lineno, t.name, t in top_level)
                for t in syntax.find_test_functions(text)
            )

    def test_report(self):
        rows = [
            (
                root,
                lib,
                rel_path,
                "class",
                class_name,
                name,
                f"{rel_path}::{class_name}::{name}",
            )
            for root, lib, rel_path, _, class_name, name in self.class_tests()
        ]
        rows += [
            (root, lib, rel_path, "function", None, name, f"{rel_path}::{name}")
            for root, lib, rel_path, _, name, _ in self.function_tests()
        ]
        for (root, lib), tests in group_by(rows, lambda row: row[:2]).items():
            for position, row in enumerate(sorted(tests, key=lambda row: row[2]), 1):
                yield root, lib, position, base(lib), *row[2:]

    def test_identifier(self):
        return {(row[0], row[1], row[-1]) for row in self.test_report()}

    def test_catalog(self):
        for key, rows in group_by(
            self.test_report(), lambda row: (row[0], row[1], row[4])
        ).items():
            names_by_class = {
                class_name: [row[7] for row in tests]
                for class_name, tests in group_by(rows, lambda row: row[6]).items()
            }
            function_names = names_by_class.pop(None)
            yield *key, sorted(names_by_class.items()), function_names

    def uncollected_tests(self):
        for (root, path), text in self.text.items():
            for node in syntax.nodes(text, syntax.FUNCTION_DEF_TYPES):
                reasons = {
                    "no_library": not self.containing(root, path),
                    "excluded_directory": SKIPPED_DIRS & set(path.split("/")),
                    "file_name": not base(path).startswith("test_"),
                    "async": isinstance(node, ast.AsyncFunctionDef),
                }
                if node.name.startswith("test_") and any(reasons.values()):
                    yield root, path, node.lineno, node.name, next(
                        filter(reasons.get, reasons)
                    )

    def inherited_testcases(self):
        for keys in group_by(
            self.owner, lambda key: (key[0], self.owner[key])
        ).values():
            unvisited_classes = {
                node: key
                for key in keys
                for node in syntax.nodes(self.text[key], ast.ClassDef)
            }
            frontier = [node for node in unvisited_classes if syntax.is_testcase(node)]
            for depth in count():
                yield from (
                    (*unvisited_classes.pop(node), node.lineno, node.name, depth)
                    for node in frontier
                )
                parent_names = {node.name for node in frontier}
                frontier = [
                    node
                    for node in unvisited_classes
                    if parent_names & set(map(syntax.tail, node.bases))
                ]
                if not frontier:
                    break

    def stub_test_mentions(self):
        test_files_by_library = group_by(
            self.suite_files, lambda key: (key[0], self.owner[key])
        )
        for key, names in self.unfinished.items():
            for name in names:
                test_files = test_files_by_library[key[0], self.owner[key]]
                matches = [
                    file
                    for file in test_files
                    for test in self.suite_files[file]
                    if syntax.find_references([test], name)
                ]
                yield *key, name, self.owner[key], len(matches), len(set(matches))

    def library_progress(self):
        files_by_library = group_by(self.python_files(), lambda row: row[:2])
        test_counts = Counter(row[:2] for row in self.function_tests())
        for library in self.libraries:
            texts = [
                self.text[root, path] for root, _, path, _ in files_by_library[library]
            ]
            n_defs = sum(len(syntax.nodes(text, ast.FunctionDef)) for text in texts)
            stub_counts = [len(syntax.stub_defs(text)) for text in texts]
            n_parse_failures = sum(
                syntax.get_parse_status(text) != "ok" for text in texts
            )
            completion_ratio = (n_defs - sum(stub_counts)) / n_defs if n_defs else None
            yield *library, len(texts), n_parse_failures, n_defs, sum(stub_counts), sum(
                map(bool, stub_counts)
            ), test_counts[library], completion_ratio

    def team_backlog(self):
        team_by_root = {row.root_id: None for row in self.copies} | {
            row.root_id: row.team for row in self.tables["workspaces"]
        }
        rollup_groups = [
            ("root", team, root, {root}) for root, team in team_by_root.items()
        ] + [("all", None, None, set(team_by_root))]
        rollup_groups += [
            ("team", team, None, set(roots))
            for team, roots in group_by(team_by_root, team_by_root.get).items()
        ]
        for *group_key, roots in rollup_groups:
            stub_counts = [
                len(names)
                for (root, _), names in self.unfinished.items()
                if root in roots
            ]
            yield *group_key, len(roots), sum(
                root in roots for root, _ in self.libraries
            ), len(stub_counts), sum(stub_counts)

    def symbol_users(self):
        defs = [
            (key, node)
            for key, text in self.text.items()
            for node in syntax.nodes(text, ast.FunctionDef)
        ]
        return {
            (*key, node.name)
            for key, node in defs
            if syntax.find_references([node], "Tensor")
        }

    def risky_imports(self):
        return [
            (*key, syntax.find_risky_modules(text))
            for key, text in self.text.items()
            if syntax.find_risky_modules(text)
        ]

    def strip_import(self):
        return [
            (*key, *syntax.strip_risky_imports(text)) for key, text in self.text.items()
        ]

    def localize_import(self):
        return [
            (*key, *syntax.localize_imports(text)) for key, text in self.text.items()
        ]

    def write_sources(self):
        return [
            (
                row._replace(content=syntax.localize_imports(row.content)[0])
                if row[:2] in self.text
                else row
            )
            for row in self.copies
        ]

    def rewrite_risky_files(self):
        for row in self.copies:
            is_target = row[:2] in self.unfinished and syntax.find_risky_modules(
                row.content
            )
            content, status = (
                syntax.localize_imports(row.content)
                if is_target
                else (row.content, "unchanged")
            )
            yield *row._replace(content=content), status

    def write_rewritten_files(self):
        path_problems = find_path_problems(self.copies)
        for root, path, _, content, _, status in self.rewrite_risky_files():
            if status == "rewritten" and not path_problems[root, path]:
                yield root, path, len(content.encode()), hashlib.sha256(
                    content.encode()
                ).hexdigest()

    def file_errors(self):
        parse_failures = [
            (*key, syntax.get_parse_status(text), "why")
            for key, text in self.text.items()
            if syntax.get_parse_status(text) != "ok"
        ]
        return parse_failures + [
            (*row[:2], "rewrite_refused", "why")
            for row in self.rewrite_risky_files()
            if row[5] == "refused"
        ]
