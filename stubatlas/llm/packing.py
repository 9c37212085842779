"""Pack tokenized documents into training windows of several lengths (hierarchical balance packing).

Documents are tokenized, split only if they exceed the longest window, and assigned to the shortest tier that fits.
A single shuffle partitions the pieces by content hash into pools of bounded size, so each pool is representative of
the corpus and the result does not depend on input partitioning. Within a pool, tiers are packed longest first, gaps
are filled from the shorter tiers, and windows with similar attention cost are grouped into training steps.
"""

import math
from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, count, takewhile
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from stubatlas.llm.batches import map_slices
from stubatlas.llm.expressions import text_or_empty
from stubatlas.llm.sharing import PortableBroadcast
from stubatlas.llm.wordwise import ID_BYTES, WordwiseEncoder
from stubatlas.scaling.tasks import map_sorted_groups

# Per-piece overhead on top of its text or ids, so that a pool of empty texts is also bounded in size.
_OVERHEAD_BYTES = 256
_IDS_PER_POOL = 2**32
# Use one task per pool up to this limit; beyond it, a task packs several pools sequentially.
_MAX_TASKS = 50_000
_WORDS_PER_CALL = 256
_PROBE_TEXT = " It's 12 o'clock.\n\nTwo  spaces,\tand a\r\nbreak: é à "
_get_length = attrgetter("length")


@dataclass(frozen=True)
class PackingPlan:
    # The window lengths, in tokens.
    tiers: tuple[int, ...] = (1024, 2048, 4096)
    # Per step, each device gets one window of the longest size, or the same number of tokens in shorter windows.
    devices: int = 8
    # Target bytes of text per pool, which a single task packs together.
    pool_bytes: int = 8 * 1024 * 1024

    @property
    def longest(self) -> int:
        return max(self.tiers)


class Piece(NamedTuple):
    doc_id: object
    start: int
    length: int
    doc_tokens: int
    tier: int
    ids: bytes

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        head = self._replace(length=length, ids=self.ids[: length * ID_BYTES])
        tail = self._replace(
            start=self.start + length,
            length=self.length - length,
            ids=self.ids[length * ID_BYTES :],
        )
        return head, tail


class Window(NamedTuple):
    size: int
    pieces: list[Piece]

    @property
    def gap(self) -> int:
        return self.size - sum(map(_get_length, self.pieces))

    @property
    def attention_cost(self) -> int:
        return sum(piece.length**2 for piece in self.pieces)


def _encode(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> Iterator[list[int]]:
    """Yield each word's token ids. Calls are expensive, so words are batched when an added token can separate them."""
    separator_id, separator = min(
        tokenizer.get_added_tokens_decoder().items(), default=(None, "")
    )
    for batch in batched(words, _WORDS_PER_CALL):
        ids = (
            _encode(tokenizer, str(separator).join([*batch, ""]))
            if separator_id is not None
            else []
        )
        if ids.count(separator_id) == len(batch):
            id_iter = iter(ids)
            yield from (list(takewhile(separator_id.__ne__, id_iter)) for _ in batch)
        else:
            yield from (_encode(tokenizer, word) for word in batch)


def token_ids(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Encode text as little-endian uint32 token ids using ``tokenizers``, without adding special tokens."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = map(str, tokenizer.get_added_tokens_decoder().values())
    encoder = WordwiseEncoder(partial(_encode_words, tokenizer), added_tokens)
    wordwise_ids = (
        memoryview(encoder.encode(pa.array([_PROBE_TEXT]))[0].as_py())
        .cast("I")
        .tolist()
    )
    if wordwise_ids != _encode(tokenizer, _PROBE_TEXT):
        raise ValueError(
            f"{tokenizer_path} does not encode words independently of each other"
        )
    broadcast_encoder = PortableBroadcast(spark, encoder)
    return map_slices(
        text,
        lambda texts: broadcast_encoder.value.encode(texts).cast(pa.binary()),
        "binary",
    )


def _pop_best_fit(queue: list[Piece], gap: int) -> Piece | None:
    """Pop the longest piece that fills the gap exactly, alone or with one other; fall back to the longest that fits."""
    longest_idx = idx = bisect_right(queue, gap, key=_get_length) - 1
    while idx >= 0 and (remaining := gap - queue[idx].length) <= queue[idx].length:
        complement_idx = bisect_right(queue, remaining, hi=idx, key=_get_length) - 1
        if remaining == 0 or (
            complement_idx >= 0 and queue[complement_idx].length == remaining
        ):
            return queue.pop(idx)
        idx = bisect_right(queue, queue[idx].length - 1, key=_get_length) - 1
    return queue.pop(longest_idx) if longest_idx >= 0 else None


def _fill_window(
    size: int, tier_queue: list[Piece], shorter_queue: list[Piece]
) -> Window:
    """Start a window with its tier's longest piece, then add whole pieces from that tier, followed by shorter tiers.

    A piece is split to fill the gap only when no whole piece fits. Both queues must be sorted by length.
    """
    pieces = [tier_queue.pop()]
    gap = size - pieces[0].length
    while gap and (tier_queue or shorter_queue):
        filler = _pop_best_fit(tier_queue, gap) or _pop_best_fit(shorter_queue, gap)
        if filler is None:
            queue = shorter_queue or tier_queue
            filler, tail = queue.pop(0).cut(gap)
            insort(queue, tail, key=_get_length)
        pieces.append(filler)
        gap -= filler.length
    return Window(size, pieces)


def pack_tiers(pieces: Iterable[Piece], plan: PackingPlan) -> list[Window]:
    """Pack all pieces into windows. Only the last may be partially filled, in which case it has the longest size."""
    pending, windows = sorted(pieces, key=_get_length), []
    for tier in sorted(plan.tiers, reverse=True):
        tier_queue = [piece for piece in pending if piece.tier == tier]
        pending = [piece for piece in pending if piece.tier != tier]
        while tier_queue:
            windows.append(_fill_window(tier, tier_queue, pending))
    if windows and windows[-1].gap:
        last = Window(plan.longest, windows.pop().pieces)
        while windows and windows[-1].size <= last.gap:
            last.pieces.extend(windows.pop().pieces)
        windows.append(last)
    return windows


def balance_steps(
    windows: list[Window], plan: PackingPlan
) -> Iterator[list[tuple[int, Window]]]:
    """Yield training steps as lists of (device, window).

    Windows in a step have the same size and similar attention cost, and are assigned to devices in zigzag order.
    """
    device_order = [*range(plan.devices), *reversed(range(plan.devices))]
    for tier in sorted(plan.tiers, reverse=True):
        by_cost = sorted(
            (window for window in windows if window.size == tier),
            key=attrgetter("attention_cost"),
        )
        for step in batched(reversed(by_cost), plan.devices * (plan.longest // tier)):
            yield [
                (device_order[i % len(device_order)], window)
                for i, window in enumerate(step)
            ]


def _split_by_byte_limit(
    pieces: Iterable[Piece], byte_limit: int
) -> Iterator[list[Piece]]:
    """Split pieces into batches by size. A pool fits in one batch unless it is skewed by a heavily duplicated row."""
    batch, n_bytes = [], 0
    for piece in pieces:
        batch.append(piece)
        n_bytes += len(piece.ids) + _OVERHEAD_BYTES
        if n_bytes >= byte_limit:
            yield batch
            batch, n_bytes = [], 0
    yield batch


def _pack_pool(plan: PackingPlan, records: Iterator[tuple]) -> Iterator[tuple]:
    batches = _split_by_byte_limit(
        map(Piece._make, records), ID_BYTES * plan.pool_bytes
    )
    steps = (
        step
        for batch in batches
        for step in balance_steps(pack_tiers(batch, plan), plan)
    )
    sequence_ids = count()
    for step_id, assignments in enumerate(steps):
        for (device, window), sequence_id in zip(assignments, sequence_ids):
            offset = 0
            for piece in window.pieces:
                source_fields = (
                    piece.doc_id,
                    piece.start,
                    piece.length,
                    piece.doc_tokens,
                )
                yield *source_fields, sequence_id, offset, window.size, step_id, device, piece.ids
                offset += piece.length


def _split_into_tiered_pieces(tokenized: DataFrame, plan: PackingPlan) -> DataFrame:
    """Split (doc_id, ids) rows into pieces of at most ``plan.longest`` tokens, each in the shortest tier that fits."""
    doc_tokens = (octet_length("ids") / ID_BYTES).cast("int")
    starts = tokenized.withColumn(
        "start", explode(sequence(lit(0), doc_tokens - 1, lit(plan.longest)))
    )
    length = least(doc_tokens - col("start"), lit(plan.longest))
    return starts.select(
        "doc_id",
        "start",
        length.alias("length"),
        doc_tokens.alias("doc_tokens"),
        coalesce(*(when(length <= tier, tier) for tier in sorted(plan.tiers))).alias(
            "tier"
        ),
        substring("ids", col("start") * ID_BYTES + 1, length * ID_BYTES).alias("ids"),
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    plan: PackingPlan = PackingPlan(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into training sequences, returning one row per piece.

    The output columns are id, start, length, doc_tokens, sequence_id, offset, window_size, step_id, device and ids.

    Each document is encoded as its ``token_ids`` followed by ``end_id``, and every token belongs to exactly one piece.
    ``start`` is the piece's token offset in its document, and ``offset`` is its position in its sequence. Every
    sequence fills its ``window_size``, except one of the longest size per pool. Sequence and step ids are unique but
    not consecutive.

    Null or empty text is encoded as just ``end_id``, and very long text is spread across many pools. Duplicate rows
    are packed separately, and null ids are preserved. Ties in length are broken by id. Other columns are ignored,
    and empty input returns no rows.
    """
    texts = docs.select(
        col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    n_bytes = (
        texts.agg(F.sum(octet_length("text").cast("long") + _OVERHEAD_BYTES)).first()[0]
        or 1
    )
    end_token = lit(end_id.to_bytes(ID_BYTES, "little"))
    ids = concat(token_ids(docs.sparkSession, col("text"), tokenizer_path), end_token)
    n_pools = math.ceil(n_bytes / plan.pool_bytes)
    pool_id = pmod(xxhash64("doc_id", "start", "ids"), lit(n_pools))
    pieces = _split_into_tiered_pieces(
        texts.select("doc_id", ids.alias("ids")), plan
    ).withColumn("pool", pool_id)
    partitioned = pieces.repartitionById(
        min(n_pools, _MAX_TASKS), col("pool").cast("int")
    )
    packed = map_sorted_groups(
        partitioned.sortWithinPartitions("pool", "doc_id", "start", "ids"),
        ["pool"],
        partial(_pack_pool, plan),
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, start long, length long, doc_tokens long, "
        "sequence_id long, offset long, window_size int, step_id long, device int, ids binary",
    )
    global_ids = {
        name: col("pool") * _IDS_PER_POOL + col(name)
        for name in ("sequence_id", "step_id")
    }
    return (
        packed.withColumns(global_ids).drop("pool").withColumnRenamed("doc_id", id_col)
    )
