"""Small input tables covering edge cases. All files and logs, including the malformed ones, are synthetic."""

from tests.support import timestamp_at, source_files

STUB_SOURCE = "def todo():\n    raise NotImplementedError()\n"
RISKY_IMPORTS = (
    "from minitorch.tensor_functions import zeros\nfrom .tensor import Tensor\n"
)
TENSOR_USAGE_SOURCE = "def make():\n    return Tensor()\n"

STUB_FORMS = """\
def plain(): raise NotImplementedError("todo")
def dotted(): raise builtins.NotImplementedError()
def late():
    x = 1
    raise NotImplementedError() from None
def outer():
    def inner(): raise NotImplementedError()
def bare(): raise NotImplementedError
def empty(): pass
def documented():
    "Only words."
    ...
def reraises(): raise
def guarded(x):
    if x: raise NotImplementedError()
async def later(): raise NotImplementedError()
class A:
    def __init__(self): raise NotImplementedError()
    def __len__(self): raise NotImplementedError()
    @abstract
    def run(self): raise NotImplementedError()
class B:
    if True:
        def run(self): raise NotImplementedError()
"""

TEST_FORMS = """\
import unittest
import django.test
from ..pkg.forms import plain

class A(unittest.TestCase):
    def test_one(self): self.run(plain())
    def helper(self): pass
    async def test_async(self): pass
    if True:
        def test_conditional(self): pass
    class Inner(TestCase):
        def test_deep(self): pass
class B(A):
    def test_two(self): pass
class C(django.test.TestCase, metaclass=TestCase):
    def test_one(self): pass
class A(TestCase):
    def test_one(self): pass
class D(x.y.B, f(A)): pass
class Loop(Pool): pass
class Pool(Loop): pass
def test_top():
    def test_inner(): late()
try:
    def test_tried(): pass
except* E:
    def test_handler(): pass
else:
    def test_else(): pass
finally:
    def test_finally(): pass
match x:
    case 1:
        def test_case(): pass
"""

BINDING_FORMS = """\
import os.path, sys as system
from .chain import *
a, (b, *c) = d = 1, (2, 3)
declared: int
typed: int = 0
for step in [(walrus := hidden) for hidden in c]:
    with open(step) as handle: pass
try: _private = lambda argument: (inner := 1)
except E as caught: pass
match d:
    case {"k": [first, *others], **rest}: pass
type Alias[T] = list[T]
class K:
    member = 1
def f(x=(default := 1)):
    global late
    late = 1
"""
_IMPORTED_NAMES = (
    "os, path, sys, system, a, b, c, d, declared, typed, step, walrus, hidden, handle, _private, argument, inner, "
    "caught, first, others, rest, Alias, T, K, member, f, x, default, late, far, _far, dropped as kept"
)
FILE_VERSIONS = [
    "class A:\n    def f(self):\n        def g(): raise NotImplementedError()\ndef h(): return 1\ndef h(): return 2\n",
    "# moved\ndef h():\n    return (1)\ndef h(): return 2\nclass A:\n    def f(self):\n        def g(): pass\n",
    "def h(): return 2\ndef h(): return 1\nclass A:\n    class B:\n        async def f(self): 'New.'\n",
    "def h(): return 2\ndef h(): return True\nclass A:\n    class B:\n        async def f(self): 'Newer.'\n",
]

REWRITE_CASES = {
    "function": RISKY_IMPORTS + TENSOR_USAGE_SOURCE,
    "method": RISKY_IMPORTS
    + 'class A:\n    def f(self):\n        """Doc."""\n        # note\n        return x.Tensor\n',
    "signature": RISKY_IMPORTS + "def f(\n    a,\n):\n\treturn f'{Tensor}'\n",
    "nested": RISKY_IMPORTS
    + "def f():\n    @(\n        wrap\n    )\n    def g(x=Tensor):\n        return Tensor\n",
    "unused": RISKY_IMPORTS.replace("Tensor\n", "Tensor \t# kept for later\n"),
    "form feed": RISKY_IMPORTS + "\f\nx = '\u2028é'\n" + TENSOR_USAGE_SOURCE,
    "carriage return": RISKY_IMPORTS + "x = 1\ry = 2\n" + TENSOR_USAGE_SOURCE,
    "annotation": RISKY_IMPORTS + "def f(x: Tensor):\n    pass\n",
    "base": RISKY_IMPORTS + "class S(Tensor):\n    pass\n",
    "lambda": RISKY_IMPORTS + "f = lambda: Tensor\n",
    "coroutine": RISKY_IMPORTS + "async def f():\n    return Tensor()\n",
    "one line": RISKY_IMPORTS + "def f(): return Tensor()\n",
    "semicolon": RISKY_IMPORTS + "def f():\n    'é'; return Tensor()\n",
    "continued": RISKY_IMPORTS + "if x: \\\nfrom .tensor import Tensor\n",
    "in string": RISKY_IMPORTS.split("\n")[0]
    + "\nx = '''\nfrom .tensor import Tensor\n'''\n",
    "other name": RISKY_IMPORTS.replace("import Tensor", "import TensorData")
    + TENSOR_USAGE_SOURCE,
    "two names": RISKY_IMPORTS.replace("import Tensor", "import Tensor, Other")
    + TENSOR_USAGE_SOURCE,
    "not risky": (
        "from minitorch.tensor import T\nimport minitorch.tensor_functions\nfrom .tensor import Tensor\n"
        + TENSOR_USAGE_SOURCE
    ),
    "unparsable": RISKY_IMPORTS + "def f(:\n",
}

_SOURCE_BY_PATH = {
    "t.py": "import t as u\ndef top(): raise NotImplementedError()\n",
    ".py": "x = 1",
    "tests/test_root.py": "def test_root(): pass\n",
    "a/tests/test_x.py": TEST_FORMS,
    "a/tests/test_empty_case.py": "class E(TestCase): pass\n",
    "a/tests/test_none.py": "# def test_comment(): pass\n",
    "a/tests/test_stub.py": "def test_todo():\n    raise NotImplementedError()\n",
    "a/tests/conftest.py": "def test_hook(): pass\n" + STUB_SOURCE,
    "a/pkg/forms.py": STUB_FORMS,
    "a/pkg/x_test.py": "def test_suffix(): pass\n",
    "a/pkg/__init__.py": "from . import x\n" + STUB_SOURCE,
    "a/pkg/_wide.py": "def ｔｅｓｔ_ﬁ():\n    Ｔensor\n    raise ＮotImplementedError()\nclass W(ＴestCase): pass\n",
    "a/pkg/m.py": (
        "import a.pkg.x, os.path; import numpy\nfrom a.pkg.x import f\nfrom pkg.p import *\nfrom ..y.z import f\n"
        "from . import q\nfrom ...t import top\nfrom ... import t\nfrom ....u import f\nfrom s import inner\n"
        "@deco.rate\ndef use(v: w.T):\n    del k.attr\n    print(v[0].y, f'{g()}')\n    return top() + f()\n"
        "def use():\n    return again()\ndef again():\n    return use()\n"
    ),
    "a/pkg/x.py": "from .m import use\ndef f():\n    raise NotImplementedError()\n",
    "a/pkg/p.py": "from .q import done\n" + STUB_SOURCE,
    "a/pkg/q.py": "from .r import todo\nfrom .p import other\ndef done():\n    return todo()\n",
    "a/pkg/r.py": STUB_SOURCE,
    "a/pkg/selfish.py": "from .selfish import todo\nfrom .r import x\n" + STUB_SOURCE,
    "a/pkg/tensor.py": "from .unused import x\n" + STUB_SOURCE,
    "a/ring/a.py": "from .b import x\nfrom b.core.m import y\n" + STUB_SOURCE,
    "a/ring/b.py": "from .a import x\nfrom .c import x\n" + STUB_FORMS,
    "a/ring/c.py": "from .b import x\n" + STUB_SOURCE,
    "a/src/s/inner.py": "",
    "a/y/z.py": "def f(): raise NotImplementedError()",
    "a/y.z.py": STUB_SOURCE,
    "a/ｚ 100%.py": STUB_SOURCE,
    "a/𝒵.py": STUB_SOURCE,
    "a/line\nbreak.py": STUB_SOURCE,
    "a/trailing.py\n": STUB_SOURCE,
    "a/upper.PY": STUB_SOURCE,
    "a/x.egg-info/m.py": STUB_SOURCE,
    "a/other.egg-info": "",
    "a/site-packages/m.py": STUB_SOURCE,
    "a/venv/d/tests/test_d.py": "def test_d(): pass\n",
    "a/build/e/tests/test_e.py": "def test_e(): pass\n",
    "a/core/tests/test_c.py": "from a.ring.c import todo\ndef test_c(): todo()\n",
    "a/core/m.py": STUB_SOURCE,
    "a/bad/syntax.py": "print 'x'\n" + STUB_SOURCE,
    "a/bad/mark.py": "\ufeff" + STUB_SOURCE,
    "a/bad/nul.py": STUB_SOURCE + "\0",
    "a/bad/deep.py": "x = " + "-" * 100_000 + "1\n",
    "a/bad/late.py": "return '\\d'\n",
    "ab/x.py": STUB_SOURCE,
    "b/core/m.py": "from a.ring.a import x\nimport numpy.linalg\n" + STUB_SOURCE,
    "c/tests": "a file, not a directory",
    "d//tests/test_gap.py": "def test_gap(): pass\n" + STUB_SOURCE,
    "/tests/test_absolute.py": "def test_absolute(): pass\n",
    "a/../up.py": RISKY_IMPORTS + TENSOR_USAGE_SOURCE + STUB_SOURCE,
    "a/clash.py": RISKY_IMPORTS + TENSOR_USAGE_SOURCE + STUB_SOURCE,
    "a/clash.py/below.txt": "",
    "a/" + "é" * 128: "",
    "a/" + "long/" * 210 + "x": "",
    "a/n\0l": "",
    "": "",
} | {f"a/pkg/{name}.py": text + STUB_SOURCE for name, text in REWRITE_CASES.items()}

SOURCE_FILES = [
    *source_files("one", _SOURCE_BY_PATH),
    *source_files("one", dict(list(_SOURCE_BY_PATH.items())[::3])),
    ("one", "b/core/tests", True, None, None),
    ("one", "a/folder.py", True, STUB_SOURCE, None),
    ("one", "a/bad/unreadable.py", False, None, "permission denied"),
    ("one", "a/bad/silent.py", False, None, None),
    ("one", "a/bad/blank_error.py", False, None, ""),
    ("one", "a/bad/both.py", False, STUB_SOURCE, "a stale error"),
    *source_files(
        "../two",
        {
            "a/tests/test_x.py": TEST_FORMS,
            "a/ring/a.py": _SOURCE_BY_PATH["a/ring/a.py"],
        },
    ),
    *source_files(
        "../two",
        {
            "a/.hidden/_f.py": RISKY_IMPORTS + TENSOR_USAGE_SOURCE + STUB_SOURCE,
            "numpy.py": "",
        },
    ),
    *source_files(
        "done",
        {
            "lib/tests/test_a.py": f"from ..names import {_IMPORTED_NAMES}\nfrom ..gone import *\n"
        },
    ),
    *source_files(
        "done",
        {
            "lib/names.py": BINDING_FORMS,
            "lib/work.py": FILE_VERSIONS[0],
            "lib/gone.py": "dropped = 1",
        },
    ),
    *source_files(
        "done",
        {
            "lib/chain.py": "from .names import *\nfrom .end import *\nfrom .gone import *\n"
        },
    ),
    *source_files("done", {"lib/end.py": "far = _far = 1"}),
    *source_files("", {"loose.py": "import numpy\n" + STUB_SOURCE}),
]

_ENCODING_CASES = [
    b"a\r\nb\r\r\nc\r",
    b"\xffA",
    b"\xc0\x80",
    b"\xed\xa0\x80",
    b"\xe2\x82",
    "\ufffd\0".encode(),
    "x".encode("utf-16"),
]
TREE_ENTRIES = [
    *(
        (root, path, is_dir, None if text is None else text.encode())
        for root, path, is_dir, text, _ in SOURCE_FILES
    ),
    *(
        ("bytes", f"lib/f{i}.py", False, content)
        for i, content in enumerate(_ENCODING_CASES)
    ),
    ("only unsafe", "/tmp/escape.py", False, b""),
    ("r" * 300, "x.py", False, b""),
]

WORKSPACES = [
    ("one", "/env/build", "core", "custom"),
    ("../two", None, "Core ", None),
    ("unused", None, "", "missing"),
    ("teamless", None, None, "custom"),
]

_RULES = [
    ("standard", "dir", "tests"),
    ("custom", "glob", "*.PY"),
    ("custom", "glob", "[!a-s].py"),
    ("custom", "glob", "[^m].py"),
    ("custom", "glob", "[a-c.py"),
    ("custom", "glob", "line?break*"),
    ("custom", "glob", "(x|q).py"),
    ("custom", "glob", None),
    ("custom", "dir", "tests"),
    ("custom", "dir", "r.py"),
    ("custom", "dir", ""),
    ("custom", "dir", "a/ring"),
    ("custom", "name", "r.py"),
    ("custom", "name", "r.py"),
    ("custom", "name", "*.py"),
    ("custom", "suffix", ".py"),
]
EXCLUSION_RULES = [(rule_id, *rule) for rule_id, rule in enumerate(_RULES, 1)]


def run(
    run_id,
    minute,
    exit_code,
    stdout="",
    stderr=None,
    test=None,
    library="a",
    root="one",
    delay=1,
):
    return (
        run_id,
        root,
        library,
        test,
        stdout,
        stderr,
        exit_code,
        timestamp_at(minute),
        timestamp_at(minute + delay),
    )


def make_attempt(
    attempt_id,
    minute,
    exit_code,
    file="pkg/p.py",
    launch=1,
    minutes=5,
    library="a",
    delay=10,
    log=None,
):
    ended_at = None if minutes is None else timestamp_at(minute + minutes)
    return (
        attempt_id,
        launch,
        "one",
        library,
        file,
        None,
        log,
        exit_code,
        timestamp_at(minute),
        ended_at,
        timestamp_at(minute + delay),
    )


def make_edit(
    edit_id,
    minute,
    path,
    content,
    attempt_id=None,
    is_delete=False,
    root="one",
    delay=1,
):
    return (
        edit_id,
        root,
        path,
        is_delete,
        content,
        None,
        attempt_id,
        timestamp_at(minute),
        timestamp_at(minute + delay),
    )


_FAILURE_LOG = "FAILED t::a - NotImplementedError: x - y\r\nFAILED t::a - other\nFAILED  - x\nFAILED - x\nFAILED t::b \r\r\n"
_SINGLE_TEST_ID = "tests/test_x.py::A::test_one"
TEST_RUNS = [
    run(1, 0, 1, _FAILURE_LOG + "2 failed, 1 passed in 0.31s\n"),
    run(2, 10, 0, "..\n\x1f\u00a0 2 passed in 0.1s\t\r\n", delay=120),
    run(3, 20, 1, "1 failed, 2 passed in 1s\n", "3 warnings emitted\n", delay=120.01),
    run(5, 20, None, None),
    run(4, 20, 2, "1 error in 1s", delay=9000),
    run(6, 75, 0, "3 skipped, 1 xpassed, 1 warning"),
    run(7, 1439, 1, _FAILURE_LOG + "2 passed", "boom"),
    run(8, 6 * 1440 + 1, 0, "\x1b[32m٣ passed in 1234567890s in 2.s in 007.50s\x1b[0m"),
    run(
        9,
        7 * 1440,
        1,
        "FAILED t::a\n1234567890 failed, 12 failed, 3 xfailed, 4 errors, 2 skipped\u2028x",
    ),
    run(10, 5, 0, "\U00011f50 passed", library="a/core"),
    run(11, 5, 1, "x𝒵" * 50_000 + " 1 failed", library="a/core"),
    run(12, 5, 0, library="unknown", root="nowhere"),
    *(
        run(20 + n, minute, exit_code, test=_SINGLE_TEST_ID)
        for n, (minute, exit_code) in enumerate(
            [(0, 0), (10, 1), (10, 0), (11, 2), (12, 1), (20, 0)]
        )
    ),
    run(30, 30, None, test=f"{_SINGLE_TEST_ID}[1-a]"),
    run(31, 30, 0, "1 passed in 3s", test=f"{_SINGLE_TEST_ID}[a[0]]"),
    run(32, 30, 0, test=f"{_SINGLE_TEST_ID}[a][b]"),
    run(33, 40_000, 1, test=""),
    run(34, 94, 0, "1 passed in 1s", library="lib", root="done"),
]
TEST_RUNS += TEST_RUNS[::4]

FILL_ATTEMPTS = [
    make_attempt(1, 10, 0, minutes=5),
    make_attempt(2, 8, 1, delay=3000),
    make_attempt(3, 9, None, minutes=None, delay=9000),
    make_attempt(4, 20, 0, launch=2, file="ring/c.py", minutes=0),
    make_attempt(5, 20, 1, launch=2, file="ring/c.py", minutes=-15),
    make_attempt(6, 30, 1, file="pkg/r.py"),
    make_attempt(7, 29, 0, file="pkg/r.py", minutes=None, delay=8000),
    make_attempt(8, 0, 124, file="m.py", library="a/core"),
    make_attempt(9, 0, 0, file="core/m.py", launch=3),
    make_attempt(10, 0, 0, file="pkg/x.py"),
    make_attempt(11, 40_000, 0, file="gone.txt"),
]
FILL_ATTEMPTS += FILL_ATTEMPTS[1::3]

FILE_EDITS = [
    make_edit(1, 10, "a/pkg/p.py", "def todo(): return 1\n", attempt_id=1),
    make_edit(2, 20, "a/pkg/p.py", STUB_SOURCE + STUB_FORMS),
    make_edit(3, 20, "a/pkg/p.py", "def broken(:\n"),
    make_edit(4, 1440, "a/pkg/p.py", "from .r import x\n" + STUB_SOURCE),
    make_edit(5, 30, "a/pkg/r.py", STUB_SOURCE, attempt_id=7, is_delete=True),
    make_edit(6, 25, "a/pkg/r.py", STUB_FORMS, attempt_id=7, delay=5000),
    make_edit(7, 15, "a/ring/c.py", STUB_FORMS, attempt_id=4),
    make_edit(8, 5, "a/core/m.py", None, attempt_id=9),
    make_edit(9, 3000, "a/pkg/x.py", _SOURCE_BY_PATH["a/bad/deep.py"], attempt_id=10),
    make_edit(10, 50, "ab/tests/notes.txt", ""),
    make_edit(11, 50, "b/core/tests", None, is_delete=True),
    make_edit(12, 60, "a/y/z.py", None, is_delete=True),
    make_edit(13, 60, "a/never/was.py", None, is_delete=True),
    make_edit(14, 70, "a/folder.py", STUB_SOURCE),
    make_edit(15, 70, "new/tests/test_n.py", STUB_SOURCE, root="three"),
    make_edit(16, 80, "loose.py", "def broken(:\n"),
    make_edit(17, 90, "lib/work.py", FILE_VERSIONS[1], attempt_id=50, root="done"),
    make_edit(18, 91, "lib/work.py", "def broken(:\n", root="done"),
    make_edit(19, 92, "lib/work.py", FILE_VERSIONS[2], attempt_id=51, root="done"),
    make_edit(20, 93, "lib/work.py", FILE_VERSIONS[3], root="done"),
    make_edit(21, 94, "lib/gone.py", None, is_delete=True, root="done"),
]
FILE_EDITS += FILE_EDITS[::5]

TABLES = {
    "source_files": SOURCE_FILES,
    "tree_entries": TREE_ENTRIES,
    "workspaces": WORKSPACES,
    "exclusion_rules": EXCLUSION_RULES,
    "test_runs": TEST_RUNS,
    "fill_attempts": FILL_ATTEMPTS,
    "file_edits": FILE_EDITS,
}

# Each two-character token is a directed edge (source, target); "?" is absent from the node table.
GRAPHS = {
    "diamond": "ab ac bd cd ab a? ?a",
    "pair": "ab ba",
    "self": "aa ba",
    "victim loses all": "ab ba ac",
    "two passes": "ab ba bc cb",
    "bridge": "ab ba bc cd de ed",
    "equal cycles": "ac ab bd be cd ea da ee",
}
TABLES["module_nodes"] = [
    (root, node) for root in [*GRAPHS, "no edges"] for node in "abcdea"
]
TABLES["module_edges"] = [
    (root, *edge)
    for root, edges in (GRAPHS | {"no nodes": "ab ba"}).items()
    for edge in edges.split()
]
