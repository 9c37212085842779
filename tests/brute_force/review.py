"""Brute-force expected results for the jobs that review code changes and evaluate workspaces."""

import ast
from collections import Counter
from itertools import pairwise

from tests.brute_force import graphs, syntax
from tests.brute_force.common import group_by
from tests.brute_force.edits import EditAnswers
from tests.brute_force.logs import LogAnswers
from tests.brute_force.plans import CorpusAnswers


def extract_functions(content: str) -> dict[str, list]:
    def visit(node, prefix: str):
        for child in ast.iter_child_nodes(node):
            if isinstance(child, syntax.FUNCTION_DEF_TYPES):
                yield prefix + child.name, child
            elif not isinstance(child, ast.expr):
                yield from visit(
                    child,
                    (
                        f"{prefix}{child.name}."
                        if isinstance(child, ast.ClassDef)
                        else prefix
                    ),
                )

    defs_by_name = group_by(visit(syntax.parsed(content)[1], ""), lambda pair: pair[0])
    return {name: [node for _, node in pairs] for name, pairs in defs_by_name.items()}


def diff_functions(old_content: str, new_content: str):
    """Yield (name, change type, whether it previously existed and contained no stub) for each changed function."""
    old_defs = extract_functions(old_content)
    new_defs = extract_functions(new_content)
    for name in old_defs | new_defs:
        if list(map(ast.dump, old_defs.get(name, []))) != list(
            map(ast.dump, new_defs.get(name, []))
        ):
            had_stub, has_stub = (
                any(
                    node in syntax.stub_defs(text)
                    for function in defs.get(name, [])
                    for node in ast.walk(function)
                )
                for text, defs in ((old_content, old_defs), (new_content, new_defs))
            )
            change_flags = {
                "added": name not in old_defs,
                "removed": name not in new_defs,
                "filled": had_stub and not has_stub,
            }
            yield name, next(
                filter(change_flags.get, change_flags), "modified"
            ), name in old_defs and not had_stub


def get_bound_names(content: str | None) -> set[str]:
    def collect_subtree_nodes(roots) -> set:
        return {node for root in roots for node in ast.walk(root)}

    definition_types = (*syntax.FUNCTION_DEF_TYPES, ast.ClassDef)
    excluded_nodes = collect_subtree_nodes(
        statement
        for node in syntax.nodes(content, definition_types)
        for statement in node.body
    )
    excluded_nodes |= collect_subtree_nodes(
        node.body for node in syntax.nodes(content, ast.Lambda)
    )
    excluded_nodes |= collect_subtree_nodes(
        node.target for node in syntax.nodes(content, ast.comprehension)
    )
    excluded_nodes |= {
        node.target
        for node in syntax.nodes(content, ast.AnnAssign)
        if node.value is None
    }

    def find_module_scope_nodes(node_types) -> set:
        return set(syntax.nodes(content, node_types)) - excluded_nodes

    return (
        {
            node.id
            for node in find_module_scope_nodes(ast.Name)
            if isinstance(node.ctx, ast.Store)
        }
        | {
            node.asname or node.name.split(".")[0]
            for node in find_module_scope_nodes(ast.alias)
        }
        | {
            node.name
            for node in find_module_scope_nodes(
                (*definition_types, ast.ExceptHandler, ast.MatchAs, ast.MatchStar)
            )
        }
        | {node.rest for node in find_module_scope_nodes(ast.MatchMapping)}
    )


def find_failing_imports(corpus: CorpusAnswers, old_index: dict) -> dict[tuple, str]:
    imports = {
        (*key, syntax.resolve_relative_import(key[1], module, level), name)
        for key, text in corpus.text.items()
        for _, module, level, names in syntax.parse_imports(text)
        for name in names
    }
    edges = [
        (root, path, corpus.index.get((root, module)))
        for root, path, module, name in imports
        if name == "*"
    ]
    star_import_graph = graphs.build_graph(corpus.text, edges)
    bound_names_cache = {}
    problems = {}

    def binds_name(file_key: tuple, name: str) -> bool:
        if file_key not in bound_names_cache:
            bound_names_cache[file_key] = get_bound_names(corpus.text[file_key])
        return name in bound_names_cache[file_key]

    for key in imports:
        root, _, module, name = key
        file_key = (root, corpus.index.get((root, module)))
        if file_key not in corpus.text:
            problems[key] = "module_gone" if (root, module) in old_index else None
        elif syntax.get_parse_status(corpus.text[file_key]) != "ok":
            problems[key] = "module_broken"
        elif name != "*":
            sources = (
                [file_key]
                if name.startswith("_")
                else graphs.compute_distances(star_import_graph, file_key)
            )
            problems[key] = (
                None
                if any(binds_name(source, name) for source in sources)
                else "name_missing"
            )
    return {key: problem for key, problem in problems.items() if problem}


class ReviewAnswers:
    def __init__(self, edits: EditAnswers, logs: LogAnswers):
        self.edits = edits
        self.logs = logs
        self.old = edits.old

    def function_changes(self):
        for key, edits in self.edits.by_file.items():
            versions = [(None, ""), (None, self.old.text.get(key))]
            versions += [
                (edit, "" if edit.is_delete else edit.content)
                for edit in edits
                if key[1].endswith(".py")
            ]
            for (_, old_content), (edit, new_content) in pairwise(
                version
                for version in versions
                if syntax.get_parse_status(version[1]) == "ok"
            ):
                for name, change, was_finished in (
                    diff_functions(old_content, new_content) if edit else ()
                ):
                    is_off_task = edit.attempt_id is not None and was_finished
                    yield edit.edit_id, name, *key, edit.attempt_id, change, is_off_task

    def broken_imports(self):
        old_failures, new_failures = (
            find_failing_imports(corpus, self.old.index)
            for corpus in (self.old, self.edits.new)
        )
        return [
            (*key, problem, key not in old_failures)
            for key, problem in new_failures.items()
        ]

    def evaluate_workspaces(self):
        def get_file_state(key: tuple) -> str:
            text = self.edits.new.text.get(key)
            return (
                "lost"
                if syntax.get_parse_status(text) != "ok"
                else "unfinished" if syntax.stubs(text) else "finished"
            )

        done_files = {
            (row[1], f"{row[2]}/{row[3]}")
            for row in self.logs.attempt_outcomes()
            if row[4] == "done"
        }
        suite_results = {row[:2]: row[5:] for row in self.logs.suite_evaluation()}
        for (root, library), keys in group_by(
            self.old.unfinished, lambda key: (key[0], self.old.owner[key])
        ).items():
            state_counts, done_file_states = Counter(map(get_file_state, keys)), [
                get_file_state(key) for key in keys if key in done_files
            ]
            started_at, summary, verdict = suite_results[root, library]
            edits = [
                edit
                for edit in self.logs.edits[root]
                if edit.path.startswith(f"{library}/")
            ]
            is_stale = started_at and any(edit.edited_at > started_at for edit in edits)
            counts = (
                len(keys),
                *(state_counts[state] for state in ("finished", "unfinished", "lost")),
                len(done_file_states),
            )
            is_accepted = (
                state_counts["finished"] == len(keys)
                and verdict == "passed"
                and not is_stale
            )
            yield root, library, *counts, len(
                done_file_states
            ) - done_file_states.count(
                "finished"
            ), verdict, summary, is_stale, is_accepted
