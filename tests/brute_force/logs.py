"""Brute-force expected results for the jobs that process test runs and fill attempts."""

import re
from collections import Counter
from datetime import timedelta
from itertools import pairwise, takewhile

from tests.brute_force.common import base, group_by
from tests.brute_force.edits import to_utc_date
from tests.brute_force.plans import CorpusAnswers


def extract_summary_line(stdout: str | None, stderr: str | None) -> str:
    def has_count(line: str) -> bool:
        word_pairs = pairwise(line.split(" "))
        return any(
            a[-1:].isdecimal()
            and b.startswith(("failed", "passed", "xfailed", "warnings"))
            for a, b in word_pairs
        )

    return ["", *filter(has_count, ((stdout or "") + (stderr or "")).split("\n"))][
        -1
    ].strip()


def get_run_summary(run) -> str:
    return extract_summary_line(run.stdout, run.stderr)


def passed(row) -> bool:
    return row.exit_code == 0


def library(row) -> tuple:
    return row.root_id, row.library_path


def parse_seconds(text: str) -> float | None:
    durations = [
        match[1]
        for match in re.finditer(r"(?= in (([0-9]+)(\.[0-9]+)?)s)", text)
        if len(match[2]) <= 9
    ]
    return float(durations[0]) if durations else None


def parse_count(text: str, label: str) -> int:
    matches = [
        m
        for m in re.finditer("[0-9]+", text)
        if len(m[0]) <= 9 and text.startswith(f" {label}", m.end())
    ]
    return int(matches[0][0]) if matches else 0


class LogAnswers:
    def __init__(self, tables, corpus: CorpusAnswers):
        self.corpus = corpus
        self.edits = group_by(tables["file_edits"], lambda edit: edit.root_id)
        self.runs = sorted(
            set(tables["test_runs"]), key=lambda run: (run.started_at, run.run_id)
        )
        self.attempts = sorted(
            set(tables["fill_attempts"]),
            key=lambda row: (row.started_at, row.attempt_id),
        )
        self.singles = [run for run in self.runs if run.test_id is not None]
        self.suites = dict(
            group_by([run for run in self.runs if run.test_id is None], library)
        )
        self.assignments = group_by(
            self.attempts, lambda row: (row.launch_id, *library(row), row.rel_path)
        )

    def edited_between(self, earlier_run, later_run) -> list[str]:
        edits_in_window = [
            edit
            for edit in self.edits[later_run.root_id]
            if earlier_run.started_at < edit.edited_at <= later_run.started_at
        ]
        return sorted(
            {
                edit.path
                for edit in edits_in_window
                if edit.path.startswith(f"{later_run.library_path}/")
            }
        )

    def run_results(self):
        return [
            (
                r.run_id,
                *library(r),
                r.test_id,
                r.started_at,
                get_run_summary(r),
                passed(r),
            )
            for r in self.runs
        ]

    stream_run_results = run_results

    def run_summary(self):
        return [(run.run_id, get_run_summary(run)) for run in self.runs]

    def run_verdict(self):
        return [(*row[:5], row[6]) for row in self.run_results()]

    def run_counts(self):
        for run_id, summary in self.run_summary():
            labels = ("passed", "failed", "skipped", "xfailed", "warning", "error")
            yield run_id, *(
                parse_count(summary, label) if summary else None for label in labels
            ), parse_seconds(summary)

    def suite_evaluation(self):
        for key in self.corpus.libraries:
            if runs := self.suites.get(key):
                last_run = runs[-1]
                verdict = "passed" if passed(last_run) else "failed"
                yield *key, base(key[1]), len(
                    runs
                ), last_run.run_id, last_run.started_at, get_run_summary(
                    last_run
                ), verdict
            else:
                yield *key, base(key[1]), 0, None, None, None, "not_run"

    def stream_library_status(self):
        for key, (*_, last_run) in self.suites.items():
            last_passed_at = max(
                (run.started_at for run in self.suites[key] if passed(run)),
                default=None,
            )
            yield *key, last_run.run_id, last_run.started_at, get_run_summary(
                last_run
            ), passed(last_run), last_passed_at

    def stream_hourly_runs(self):
        on_time_runs = [
            run
            for run in self.runs
            if run.logged_at - run.started_at <= timedelta(hours=2)
        ]
        runs_by_hour = group_by(
            on_time_runs,
            lambda run: (
                run.root_id,
                run.started_at.replace(minute=0, second=0, microsecond=0),
            ),
        )
        for key, runs in runs_by_hour.items():
            n_passed = sum(map(passed, runs))
            yield *key, len(runs), n_passed, len(runs) - n_passed, sum(
                run.exit_code is None for run in runs
            )

    def suite_daily_trend(self):
        for key, runs in self.suites.items():
            for day, day_runs in group_by(
                runs, lambda run: to_utc_date(run.started_at)
            ).items():
                week_results = [
                    passed(run)
                    for run in runs
                    if 0 <= (day - to_utc_date(run.started_at)).days <= 6
                ]
                yield *key, day, len(day_runs), sum(map(passed, day_runs)), passed(
                    day_runs[-1]
                ), sum(week_results) / len(week_results)

    def test_last_status(self):
        known_tests = self.corpus.test_identifier()
        runs_by_test = group_by(
            self.singles,
            lambda run: (*library(run), re.sub(r"\[[^][]*\]\Z", "", run.test_id)),
        )
        yield from (
            (*key, True, 0, 0, None, "never_run")
            for key in known_tests - runs_by_test.keys()
        )
        for key, runs in runs_by_test.items():
            n_failed = len(runs) - sum(map(passed, runs))
            yield *key, key in known_tests, len(runs), n_failed, runs[-1].run_id, (
                "passed" if passed(runs[-1]) else "failed"
            )

    def suite_failures(self):
        for key, runs in self.suites.items():
            lines = [
                (run, line.removesuffix("\r"))
                for run in runs
                for line in (run.stdout or "").split("\n")
            ]
            failures = [
                (run, *line[7:].partition(" - "))
                for run, line in lines
                if line.startswith("FAILED ")
            ]
            for test_id, rows in group_by(failures, lambda row: row[1]).items():
                failed_runs = {run for run, *_ in rows}
                stub_failed_runs = {
                    run
                    for run, *_, reason in rows
                    if reason.startswith("NotImplementedError")
                }
                if test_id:
                    first_failed_at = rows[0][0].started_at
                    last_failed_at = rows[-1][0].started_at
                    yield *key, test_id, len(failed_runs), len(
                        stub_failed_runs
                    ), first_failed_at, last_failed_at, runs[-1] in failed_runs

    def flaky_tests(self):
        conclusive_runs = [run for run in self.singles if run.exit_code in (0, 1)]
        for key, runs in group_by(
            conclusive_runs, lambda run: (*library(run), run.test_id)
        ).items():
            flips = [
                pair
                for pair in pairwise(runs)
                if pair[0].exit_code != pair[1].exit_code
            ]
            if n_unexplained := sum(not self.edited_between(*pair) for pair in flips):
                yield *key, len(runs), len(flips), n_unexplained

    def suite_regressions(self):
        for key, runs in self.suites.items():
            for index, (prev_run, curr_run) in enumerate(pairwise(runs), 1):
                if passed(prev_run) and not passed(curr_run):
                    n_failing = len(
                        list(takewhile(lambda run: not passed(run), runs[index:]))
                    )
                    recovered_at = next(
                        (run.started_at for run in runs[index:] if passed(run)), None
                    )
                    edited_paths = self.edited_between(prev_run, curr_run)
                    yield curr_run.run_id, *key, curr_run.started_at, prev_run.run_id, edited_paths, n_failing, recovered_at

    def attempt_outcomes(self):
        for key, attempts in self.assignments.items():
            counted_attempts = attempts[:1] if passed(attempts[0]) else attempts[:2]
            outcome = (
                "done"
                if passed(counted_attempts[-1])
                else "failed" if len(counted_attempts) == 2 else "retry"
            )
            yield *key, outcome, len(counted_attempts), counted_attempts[
                -1
            ].attempt_id, len(attempts) - len(counted_attempts)

    def stream_retry_queue(self):
        exit_codes = {
            attempt.attempt_id: attempt.exit_code for attempt in self.attempts
        }
        return [
            (*row[:5], row[6], exit_codes[row[6]])
            for row in self.attempt_outcomes()
            if row[4] != "done"
        ]

    def resume_work_plan(self):
        done_files = {
            (row[1], f"{row[2]}/{row[3]}")
            for row in self.attempt_outcomes()
            if row[4] == "done"
        }
        failure_counts = Counter(
            (a.root_id, f"{a.library_path}/{a.rel_path}")
            for a in self.attempts
            if not passed(a)
        )
        for root, plan in group_by(
            sorted(self.corpus.work_plan()), lambda row: row[0]
        ).items():
            pending_paths = set()
            for _, step, _, _, lib, rel_path, _, deps, text in plan:
                if (root, path := f"{lib}/{rel_path}") not in done_files:
                    waiting_on = sorted(pending_paths.intersection(deps))
                    yield root, path, step, len(
                        pending_paths
                    ) + 1, text, failure_counts[root, path], waiting_on
                    pending_paths.add(path)

    def attempt_effect(self):
        effects = {
            (False, True): "fixed",
            (True, False): "broke",
            (True, True): "still_passing",
            (False, False): "still_failing",
        }
        for attempt in self.attempts:
            runs, ended_at = self.suites.get(library(attempt), []), max(
                attempt.started_at, attempt.ended_at or attempt.started_at
            )
            prev_run = next(
                (run for run in reversed(runs) if run.started_at < attempt.started_at),
                None,
            )
            next_run = next((run for run in runs if run.started_at >= ended_at), None)
            effect = (
                effects[passed(prev_run), passed(next_run)]
                if prev_run and next_run
                else "unknown"
            )
            yield attempt.attempt_id, *library(
                attempt
            ), prev_run and prev_run.run_id, next_run and next_run.run_id, effect

    def stream_attempt_checks(self):
        for attempt in self.attempts:
            for run in (
                self.suites.get(library(attempt), [])
                if passed(attempt) and attempt.ended_at
                else []
            ):
                if (
                    attempt.ended_at
                    <= run.started_at
                    <= attempt.ended_at + timedelta(hours=1)
                ):
                    yield attempt.attempt_id, run.run_id, *library(
                        attempt
                    ), attempt.rel_path, passed(run)
