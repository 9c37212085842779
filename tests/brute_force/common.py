from collections import defaultdict, namedtuple

File = namedtuple("File", "root_id path is_dir content read_error")


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def base(path: str) -> str:
    return path.split("/")[-1]


def get_ancestor_paths(path: str) -> list[str]:
    return [path[:i] for i, char in enumerate(path) if char == "/"]


def is_bad_path(path: str) -> bool:
    has_invalid_segment = any(
        part in ("", ".", "..") or len(part.encode()) > 255 for part in path.split("/")
    )
    return has_invalid_segment or "\0" in path or len(path.encode()) > 1024


def find_path_problems(entries) -> dict[tuple, list[str]]:
    directories = {
        (e.root_id, parent)
        for e in entries
        if not is_bad_path(e.path)
        for parent in get_ancestor_paths(e.path)
    }
    return {
        e[:2]: ["bad_path"] * is_bad_path(e.path)
        + ["file_is_folder"] * (not e.is_dir and e[:2] in directories)
        for e in entries
    }
