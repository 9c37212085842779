"""Brute-force expected results for the jobs that use the file dependency graph."""

import ast
from functools import cache, cached_property

from tests.brute_force import graphs, syntax
from tests.brute_force.catalogs import CatalogAnswers, strip_library_prefix
from tests.brute_force.common import group_by


def to_dotted_name(path: str) -> str:
    return path.replace("/", ".")


def build_module_index(keys) -> dict[tuple, str]:
    return {(root, to_dotted_name(path[:-3])): path for root, path in sorted(keys)}


class CorpusAnswers(CatalogAnswers):
    def names(self, key: tuple) -> set[str]:
        return syntax.get_imported_names(
            key[1], self.text[key]
        ) | syntax.get_used_names(self.text[key])

    def graph_among(self, keys) -> dict:
        index = build_module_index(keys)
        return graphs.build_graph(
            keys,
            [
                (*key, index.get((key[0], name)))
                for key in keys
                for name in self.names(key)
            ],
        )

    @cached_property
    def graph(self) -> dict:
        return self.graph_among(self.text)

    @cached_property
    def stub_graph(self) -> dict:
        return self.graph_among(self.unfinished)

    @cached_property
    def places(self) -> dict:
        return graphs.compute_topological_order(self.stub_graph)

    def module_name(self):
        return [(root, path, to_dotted_name(path[:-3])) for root, path in self.text]

    def module_index(self):
        files_by_module = group_by(self.module_name(), lambda row: (row[0], row[2]))
        return [
            (*module_key, max(rows)[1], len(rows))
            for module_key, rows in files_by_module.items()
        ]

    def module_imports(self):
        return [
            (*key, name)
            for key, text in self.text.items()
            for name in syntax.get_imported_names(key[1], text)
        ]

    def resolve_relative(self):
        imports = [
            (key, module, level)
            for key, text in self.text.items()
            for _, module, level, _ in syntax.parse_imports(text)
        ]
        return {
            (*key, level, module, syntax.resolve_relative_import(key[1], module, level))
            for key, module, level in imports
            if level
        }

    def name_references(self):
        return [
            (*key, name)
            for key, text in self.text.items()
            for name in syntax.get_used_names(text)
        ]

    def dependency_names(self):
        return [(*key, name) for key in self.text for name in self.names(key)]

    def dependency_edges(self):
        return graphs.list_edges(self.graph)

    def dependency_lists(self):
        return [
            (*key, sorted(path for _, path in deps)) for key, deps in self.graph.items()
        ]

    def dependency_order(self):
        topo_order = graphs.compute_topological_order(self.graph)
        return [
            (root, path, *topo_order[root, path], deps)
            for root, path, deps in self.dependency_lists()
        ]

    def work_items(self):
        for key, names in self.unfinished.items():
            deps = sorted(path for _, path in self.stub_graph[key])
            yield from ((*key, name, self.owner[key], deps) for name in names)

    def ordered_stub_files(self):
        return [(*key, *position) for key, position in self.places.items()]

    def number_steps(self):
        files_by_root = group_by(self.places, lambda key: key[0])
        return [
            (*key, step, len(files_by_root[key[0]]))
            for key, (_, step, _) in self.places.items()
        ]

    def task_text(self):
        for key, names in self.unfinished.items():
            yield *key, f"Implement the following functions in {strip_library_prefix(key[1], self.owner[key])}: {', '.join(names)}"

    def work_plan(self):
        task_texts = {(root, path): text for root, path, text in self.task_text()}
        for root, path, step, n_steps in self.number_steps():
            key, lib = (root, path), self.owner[root, path]
            deps = sorted(dep_path for _, dep_path in self.stub_graph[key])
            level = self.places[key][0]
            names = self.unfinished[key]
            yield root, step, n_steps, level, lib, strip_library_prefix(
                path, lib
            ), names, deps, task_texts[key]

    def analyze_with_rules(self):
        included_files = {
            row[:2] for row in self.apply_exclusion_rules() if row[3] is None
        } & self.text.keys()
        stub_sources = {
            key: self.text[key]
            for key in included_files
            if self.containing(*key) and syntax.stubs(self.text[key])
        }
        rewrites = {
            key: (
                syntax.localize_imports(text)
                if syntax.find_risky_modules(text)
                else (text, "unchanged")
            )
            for key, text in stub_sources.items()
        }
        topo_order = graphs.compute_topological_order(
            CorpusAnswers(
                (*key, False, text, None) for key, (text, _) in rewrites.items()
            ).graph
        )
        for key in stub_sources | self.suite_files:
            plan_fields = (
                (
                    syntax.stubs(stub_sources[key]),
                    rewrites[key][1],
                    *topo_order[key][1::-1],
                )
                if key in stub_sources
                else [None] * 4
            )
            yield *key, self.containing(*key)[0], self.n_reported_tests(
                key
            ), *plan_fields

    def n_reported_tests(self, key: tuple) -> int:
        test_classes = (
            syntax.find_testcase_classes(self.text[key])
            if key in self.suite_files
            else []
        )
        return len(self.suite_files.get(key, [])) + sum(
            len(syntax.filter_test_functions(node.body)) for node in test_classes
        )

    def plan_waves(self):
        for root, plan in group_by(self.work_plan(), lambda row: row[0]).items():
            for level, wave in group_by(plan, lambda row: row[3]).items():
                steps = [row[1] for row in wave]
                cumulative_share = sum(
                    len(row[6]) for row in plan if row[3] <= level
                ) / sum(len(row[6]) for row in plan)
                n_stubs = sum(len(row[6]) for row in wave)
                n_libraries = len({row[4] for row in wave})
                yield root, level, len(wave), n_stubs, n_libraries, min(steps), max(
                    steps
                ), cumulative_share

    def plan_critical_path(self):
        dag, _ = graphs.broken(self.stub_graph)
        dependents = graphs.reverse_graph(dag)
        effort = {key: len(names) for key, names in self.unfinished.items()}
        earliest_finish = cache(
            lambda key: effort[key] + max(map(earliest_finish, dag[key]), default=0)
        )
        critical_path_length = {
            root: max(map(earliest_finish, keys))
            for root, keys in group_by(dag, lambda key: key[0]).items()
        }
        latest_finish = cache(
            lambda key: min(
                (
                    latest_finish(dependent) - effort[dependent]
                    for dependent in dependents[key]
                ),
                default=critical_path_length[key[0]],
            )
        )
        return [
            (
                *key,
                effort[key],
                earliest_finish(key),
                latest_finish(key) - earliest_finish(key),
            )
            for key in dag
        ]

    def circular_import_audit(self):
        cyclic_components = graphs.find_cyclic_components(self.graph)
        risky_files = {row[:2] for row in self.risky_imports()}
        yield from (
            (*key, "false_alarm", None, None)
            for key in risky_files - cyclic_components.keys()
        )
        for key, members in cyclic_components.items():
            yield *key, "confirmed" if key in risky_files else "missed", members[0][
                1
            ], len(members)

    def hidden_stub_dependencies(self):
        for key in self.unfinished:
            for dep, hops in graphs.compute_distances(
                self.graph, key, lambda node: node not in self.unfinished
            ).items():
                if dep in self.unfinished and hops >= 2:
                    yield *key, dep[1], hops, self.places[key][1] < self.places[dep][1]

    def top_blocking_stubs(self):
        dependents = graphs.reverse_graph(self.graph)
        for root, keys in group_by(self.unfinished, lambda key: key[0]).items():
            ranked_files = sorted(
                (1 - len(graphs.compute_distances(dependents, key)), key)
                for key in keys
            )
            for rank, (negated_count, key) in enumerate(ranked_files[:10], 1):
                if negated_count:
                    yield root, rank, key[1], -negated_count, len(self.unfinished[key])

    def relevant_tests(self):
        for key, tests in self.suite_files.items():
            distances = graphs.compute_distances(self.graph, key).items()
            yield from (
                (*dep, key[1], hops, len(tests))
                for dep, hops in distances
                if dep in self.unfinished
            )

    def change_impact(self):
        changed_files = {
            (edit.root_id, edit.path) for edit in self.tables["file_edits"]
        }
        for key in self.graph:
            distances = graphs.compute_distances(self.graph, key).items()
            if changed_deps := [
                (hops, dep[1]) for dep, hops in distances if dep in changed_files
            ]:
                yield *key, *min(changed_deps), key in self.suite_files

    def blocked_functions(self):
        top_level = [
            (key, node)
            for key, text in self.text.items()
            for node in syntax.parsed(text)[1].body
        ]
        defs = [
            (key, node) for key, node in top_level if isinstance(node, ast.FunctionDef)
        ]
        stubs = {
            (*key, node.name)
            for key, node in defs
            if node in syntax.stub_defs(self.text[key])
        }
        call_graph = {(*key, node.name): set() for key, node in defs}
        for key, node in defs:
            for call in ast.walk(node):
                if isinstance(call, ast.Call) and isinstance(call.func, ast.Name):
                    candidate_files = (
                        [key] if (*key, call.func.id) in call_graph else self.graph[key]
                    )
                    call_graph[*key, node.name] |= {
                        (*file, call.func.id) for file in candidate_files
                    } & call_graph.keys()
        for function in call_graph.keys() - stubs:
            distances = graphs.compute_distances(call_graph, function).items()
            if blocking_stubs := [
                (hops, *callee[1:]) for callee, hops in distances if callee in stubs
            ]:
                yield *function, *min(blocking_stubs)

    def library_dependencies(self):
        def get_library_pair(edge):
            return (
                edge[0],
                self.owner.get((edge[0], edge[1])),
                self.owner.get((edge[0], edge[2])),
            )

        edges_by_pair = dict(group_by(self.dependency_edges(), get_library_pair))
        for (root, lib, dep_lib), edges in edges_by_pair.items():
            if None not in (lib, dep_lib) and lib != dep_lib:
                file_counts = [len({edge[side] for edge in edges}) for side in (1, 2)]
                yield root, lib, dep_lib, len(edges), *file_counts, (
                    root,
                    dep_lib,
                    lib,
                ) in edges_by_pair

    def library_order(self):
        libraries = {(root, lib) for (root, _), lib in self.owner.items()}
        graph = graphs.build_graph(
            libraries, [row[:3] for row in self.library_dependencies()]
        )
        return [
            (*library, *position)
            for library, position in graphs.compute_topological_order(graph).items()
        ]

    def external_packages(self):
        local_names = {
            (row.root_id, part) for row in self.copies for part in row.path.split("/")
        }
        absolute_imports = [
            (key, module)
            for key in self.owner
            for _, module, level, _ in syntax.parse_imports(self.text[key])
            if not level
        ]
        package_refs = {
            (module.split(".")[0], *key) for key, module in absolute_imports
        }
        external_refs = [
            ref
            for ref in package_refs
            if not {(ref[1], ref[0]), (ref[1], f"{ref[0]}.py")} & local_names
        ]
        return [
            (name, len(rows), len({row[1] for row in rows}))
            for name, rows in group_by(external_refs, lambda ref: ref[0]).items()
        ]

    def files_loaded_by(self, key: tuple, imports: list) -> set[tuple]:
        root, path = key
        candidates = set()
        for _, module, level, names in imports:
            if (module := syntax.resolve_relative_import(path, module, level)) is None:
                continue
            libraries = [] if level else self.containing(root, path)
            prefixes = [
                "",
                *(
                    to_dotted_name(lib) + infix
                    for lib in libraries
                    for infix in (".", ".src.")
                ),
            ]
            for name in [
                module,
                *(f"{module}.{name}" if module else name for name in names),
            ]:
                candidates |= {
                    (root, prefix + name + suffix)
                    for prefix in prefixes
                    for suffix in ("", ".__init__")
                }
        return {
            (root, path, self.index[candidate])
            for candidate in candidates
            if candidate in self.index
        }

    @cached_property
    def index(self) -> dict[tuple, str]:
        return build_module_index(self.text)

    def missed_dependencies(self):
        import_edges = {
            edge
            for key, text in self.text.items()
            for edge in self.files_loaded_by(key, syntax.parse_imports(text))
        }
        return import_edges - set(self.dependency_edges())
