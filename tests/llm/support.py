"""Shared test helpers and edge-case rows that every document operator must handle."""

import hashlib
import os

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}
# Column names that the operators also use, added to the inputs to test for name collisions.
CLASHING_COLUMNS = "id ids score spans matches label fingerprint component_id node vector host start row copy".split()

# Null and empty texts, a duplicate row, a null ID, non-BMP Unicode characters, and a very long text.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (9004, "said twice"),
    (9004, "said twice"),
    (None, "a text without an id"),
    (9005, "😀 İstanbul ǅ K ß \x00 end"),
    (9006, " ".join(f"word{i % 977}" for i in range(60_000))),
]


def write_table(
    data_dir, table_name: str, rows: list[tuple], clashing: bool = True
) -> str:
    """Write the rows to Parquet, filling missing fields with nulls, and return the directory path."""
    schema = pa.schema(SCHEMAS[table_name])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for column in CLASHING_COLUMNS if clashing else ():
        table = table.append_column(
            column, pa.array(["extra"] * len(rows), pa.string())
        )
    os.makedirs(data_dir, exist_ok=True)
    pq.write_table(table, os.path.join(data_dir, f"{table_name}.parquet"))
    return str(data_dir)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        os.path.join(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_texts(data_dir: str) -> list[tuple[int, str]]:
    return read_rows(data_dir, "documents", "doc_id", "text")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_connected_components(node_ids, edges) -> dict:
    """Map each node ID to the smallest ID in its connected component using breadth-first search."""
    neighbours = {node_id: [] for node_id in node_ids}
    component_ids = {}
    for left, right in edges:
        neighbours[left].append(right)
        neighbours[right].append(left)
    for start in sorted(neighbours):
        queue = [start]
        for node in queue:
            if node not in component_ids:
                component_ids[node] = start
                queue += neighbours[node]
    return component_ids
