"""Reference implementations of jobs that process file edits, using a full recompute of the corpus."""

from datetime import UTC
from functools import cached_property

from tests.brute_force import syntax
from tests.brute_force.common import group_by
from tests.brute_force.plans import CorpusAnswers


def get_content_after_edit(edit):
    return None if edit.is_delete else edit.content


def to_utc_date(timestamp):
    return timestamp and timestamp.astimezone(UTC).date()


class EditAnswers:
    def __init__(self, tables, corpus: CorpusAnswers):
        self.edits = sorted(
            set(tables["file_edits"]), key=lambda edit: (edit.edited_at, edit.edit_id)
        )
        self.by_file = dict(
            group_by(self.edits, lambda edit: (edit.root_id, edit.path))
        )
        self.attempts = set(tables["fill_attempts"])
        self.old = corpus

    @cached_property
    def new(self) -> CorpusAnswers:
        return CorpusAnswers(row[:5] for row in self.merge_file_edits())

    def merge_file_edits(self):
        latest_edits = [edits[-1] for edits in self.by_file.values()]
        upserts = [
            (e.root_id, e.path, False, e.content, e.read_error, e.edit_id)
            for e in latest_edits
            if not e.is_delete
        ]
        return upserts + [
            (*row, None) for row in self.old.copies if row[:2] not in self.by_file
        ]

    def refresh_stub_report(self):
        old, new = (
            {row[:3]: row[4] for row in corpus.stub_report()}
            for corpus in (self.old, self.new)
        )
        for key in old | new:
            if old.get(key) != new.get(key):
                change_type = (
                    "added"
                    if key not in old
                    else "removed" if key not in new else "changed"
                )
                yield *key, change_type, old.get(key), new.get(key)

    def refresh_dependency_edges(self):
        old = set(self.old.dependency_edges())
        new = set(self.new.dependency_edges())
        return [
            (*edge, "added" if edge in new else "removed", edge[:2] in self.by_file)
            for edge in old ^ new
        ]

    def replan_after_edits(self):
        for key, (level, step, _) in self.new.places.items():
            old_level, old_step, _ = self.old.places.get(key, (None, None, None))
            yield *key, step, level, self.new.unfinished[key], old_step, old_level

    def stream_stub_files(self):
        for root, path, is_dir, content, _, edit_id in self.merge_file_edits():
            if not is_dir and path.endswith(".py") and syntax.stubs(content):
                yield root, path, syntax.stubs(content), edit_id

    def stream_broken_edits(self):
        for e in self.edits:
            if (
                not e.is_delete
                and e.path.endswith(".py")
                and syntax.get_parse_status(e.content) != "ok"
            ):
                for library in self.old.containing(e.root_id, e.path)[:1]:
                    yield e.edit_id, e.root_id, e.path, library, e.attempt_id, e.edited_at, syntax.get_parse_status(
                        e.content
                    )

    def attempt_audit(self):
        for attempt in self.attempts:
            key = (attempt.root_id, f"{attempt.library_path}/{attempt.rel_path}")
            edits = [
                edit
                for edit in self.by_file.get(key, [])
                if edit.attempt_id == attempt.attempt_id
            ]
            if attempt.exit_code == 0:
                yield attempt.attempt_id, *key, *(
                    self._audit(edits[-1]) if edits else (None, "no_edit", None)
                )

    @staticmethod
    def _audit(edit):
        if syntax.get_parse_status(get_content_after_edit(edit)) == "ok":
            return (
                edit.edit_id,
                "stubs_left" if syntax.stubs(edit.content) else "complete",
                syntax.stubs(edit.content),
            )
        finding = (
            "deleted"
            if edit.is_delete
            else "unreadable" if edit.content is None else "unparsable"
        )
        return edit.edit_id, finding, None

    def stub_lifetimes(self):
        for key in self.old.text.keys() | {
            key for key in self.by_file if key[1].endswith(".py")
        }:
            open_stubs = dict.fromkeys(syntax.stubs(self.old.text.get(key)))
            intervals = []
            for edit in self.by_file.get(key, []):
                stub_names = syntax.stubs(get_content_after_edit(edit))
                close_reason = (
                    "deleted"
                    if edit.is_delete
                    else (
                        "resolved"
                        if syntax.get_parse_status(edit.content) == "ok"
                        else "broken"
                    )
                )
                intervals += [
                    (name, opened_at, edit.edited_at, close_reason)
                    for name, opened_at in open_stubs.items()
                    if name not in stub_names
                ]
                open_stubs = {
                    name: open_stubs.get(name, edit.edited_at) for name in stub_names
                }
            intervals += [
                (name, opened_at, None, None) for name, opened_at in open_stubs.items()
            ]
            for name, rows in group_by(intervals, lambda interval: interval[0]).items():
                yield from (
                    (*key, name, interval_number, *row[1:])
                    for interval_number, row in enumerate(rows, 1)
                )

    def stub_burndown(self):
        lifetimes_by_root = group_by(self.stub_lifetimes(), lambda row: row[0])
        for root, day in {
            (edit.root_id, to_utc_date(edit.edited_at)) for edit in self.edits
        }:
            intervals = [
                (to_utc_date(opened_at), to_utc_date(closed_at), reason)
                for *_, opened_at, closed_at, reason in lifetimes_by_root[root]
            ]
            close_reasons = [
                reason for _, closed_on, reason in intervals if closed_on == day
            ]
            n_open = sum(
                (opened_on is None or opened_on <= day)
                and (closed_on is None or closed_on > day)
                for opened_on, closed_on, _ in intervals
            )
            n_opened = sum(opened_on == day for opened_on, _, _ in intervals)
            n_resolved = close_reasons.count("resolved")
            yield root, day, n_opened, n_resolved, len(
                close_reasons
            ) - n_resolved, n_open
