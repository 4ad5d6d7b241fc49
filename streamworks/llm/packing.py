"""Concatenate-and-cut packing of tokenized documents into fixed training windows.

Documents are laid end to end, in the order in which their partitions are
numbered, and cut every ``window`` tokens. Each task numbers its own tokens;
prefix sums over the tasks' totals turn that into global offsets, so no row
moves to find its place. Only windows that straddle two tasks are put
together from boundary records in a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamworks.llm import byte_tokens
from streamworks.llm.batches import byte_slices, release_memory
from streamworks.llm.scratch import Scratch

SEPARATOR = 0
_ID_BYTES = 4


def token_table(docs: DataFrame, tokenizer_path: str, scratch: Scratch,
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize every text once: ``(doc, begin, doc_tokens, ids)``.

    ``ids`` are the text's token ids and one :data:`SEPARATOR`, as unsigned
    little-endian 32-bit numbers; ``begin`` is the global offset of the first.
    Null texts count as empty and so hold the separator alone.
    """
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, total = TaskContext.get().partitionId(), 0
        encode, separator = byte_tokens.load(tokenizer_path).encode, np.array([SEPARATOR], "<u4").tobytes()
        for batch in batches:
            for part in byte_slices(batch, "text"):
                ids = [encode(x or "") + separator for x in part.column("text").to_pylist()]
                sizes = np.array([len(x) // _ID_BYTES for x in ids], np.int64)
                begins = total + np.cumsum(sizes) - sizes
                total += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.array(np.full(len(ids), task, np.int64)), pa.array(begins),
                     pa.array(sizes), pa.array(ids, pa.binary())], ["doc", "task", "place", "doc_tokens", "ids"])
        release_memory()

    named = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    table = scratch.save(named.mapInArrow(
        tokenize, f"doc {named.schema['doc'].dataType.simpleString()}, task long, place long, doc_tokens long, ids binary"))
    totals = table.groupBy("task").agg(F.sum("doc_tokens").alias("total"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)  # one row per task
    bases = totals.select("task", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    return table.join(F.broadcast(bases), "task").select(
        "doc", (F.col("base") + F.col("place")).alias("begin"), "doc_tokens", "ids")


def pieces(tokens: DataFrame, window: int = 1024) -> DataFrame:
    """Cut a :func:`token_table` at every multiple of ``window``.

    One row per piece of a document: ``(doc, start, length, ids, doc_tokens,
    sequence_id, offset)``, where ``start`` counts the document's ids before
    the piece and ``offset`` is its place in the sequence. All sequences are
    full but the last one.
    """
    end = F.col("begin") + F.col("doc_tokens")
    cut = tokens.select("*", F.explode(F.expr(
        f"sequence(begin div {window}, (begin + doc_tokens - 1) div {window})")).alias("sequence_id"))
    opens = F.col("sequence_id") * window
    first, last = F.greatest("begin", opens), F.least(end, opens + window)
    return cut.select("doc", (first - F.col("begin")).alias("start"), (last - first).alias("length"), "ids",
                      "doc_tokens", "sequence_id", (first - opens).alias("offset")).withColumn(
        "ids", F.expr(f"substring(ids, cast(start * {_ID_BYTES} + 1 as int), cast(length * {_ID_BYTES} as int))"))


def sequences(tokens: DataFrame, scratch: Scratch, window: int = 1024) -> DataFrame:
    """The packed training sequences: ``(sequence_id, input_ids array<int>)``.

    A task emits each window that its own rows fill; parts of other windows
    leave it as boundary records, which are joined by sequence.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, int, bytes]] = []
        expected, held = -1, bytearray()

        def close() -> None:
            if held:
                begin = expected - len(held) // _ID_BYTES
                rows.append((begin // window, begin % window, bytes(held)))
                held.clear()

        def emitted() -> pa.RecordBatch:
            out = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))]
            rows.clear()
            return pa.RecordBatch.from_arrays(out, ["sequence_id", "offset", "ids"])

        for batch in batches:
            for begin, ids in zip(batch.column("begin").to_pylist(), batch.column("ids").to_pylist()):
                if begin != expected:
                    close()
                    expected = begin
                taken = 0
                while taken < len(ids):
                    size = min(len(ids) - taken, (window - expected % window) * _ID_BYTES)
                    held += ids[taken:taken + size]
                    taken += size
                    expected += size // _ID_BYTES
                    if expected % window == 0:
                        close()
            if rows:
                yield emitted()
        close()
        if rows:
            yield emitted()

    parts = tokens.select("begin", "ids").mapInArrow(fill, "sequence_id long, offset long, ids binary")
    parts = scratch.save(parts)
    full = F.length("ids") == window * _ID_BYTES
    joined = parts.where(~full).groupBy("sequence_id").agg(F.expr(
        "aggregate(array_sort(collect_list(struct(offset, ids))), cast('' as binary), "
        "(joined, part) -> concat(joined, part.ids))").alias("ids"))
    return parts.where(full).select("sequence_id", "ids").union(joined).select("sequence_id", _numbers("ids"))


def _numbers(column: str):
    @F.arrow_udf("array<int>")
    def unpack(packed: pa.Array) -> pa.Array:
        values = [np.frombuffer(x.as_buffer(), "<u4").astype(np.int32) for x in packed]
        return pa.array(values, pa.list_(pa.int32()))
    return unpack(F.col(column)).alias("input_ids")
