"""Brute-force, pure-Python reference implementations of each job. They share no code with the library."""

from tests.brute_force.edits import EditAnswers
from tests.brute_force.graphs import GraphAnswers
from tests.brute_force.logs import LogAnswers
from tests.brute_force.plans import CorpusAnswers
from tests.brute_force.review import ReviewAnswers
from tests.brute_force.uploads import UploadAnswers

_ANSWER_CLASSES = (
    CorpusAnswers,
    UploadAnswers,
    GraphAnswers,
    LogAnswers,
    EditAnswers,
    ReviewAnswers,
)


def has_answer(job_name: str) -> bool:
    return any(hasattr(answer_class, job_name) for answer_class in _ANSWER_CLASSES)


class Answers:
    """Compute each job's expected rows as tuples in column order. Input tables are lists of named tuples."""

    def __init__(self, tables: dict[str, list]):
        self.corpus = CorpusAnswers(tables["source_files"], tables)
        self.graphs = GraphAnswers(tables["module_nodes"], tables["module_edges"])
        self.logs = LogAnswers(tables, self.corpus)
        edit_answers = EditAnswers(tables, self.corpus)
        self._all = (
            self.corpus,
            UploadAnswers(tables["tree_entries"]),
            self.graphs,
            self.logs,
            edit_answers,
            ReviewAnswers(edit_answers, self.logs),
        )

    def of(self, job_name: str) -> list[tuple]:
        (answers,) = [answers for answers in self._all if hasattr(answers, job_name)]
        return list(getattr(answers, job_name)())
