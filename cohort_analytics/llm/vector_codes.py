"""Compression of vectors to a few bytes by learned codebooks (product quantization).

Vectors are cut into parts, and each part is stored as the number of its nearest entry in that
part's codebook. The codebooks are learned by k-means in whole numbers, so a rerun gives the
same codes on any number of machines.

Most parts keep their entry from one round to the next. A part carries the distance to its
second nearest entry and the round in which that was measured (its stamp). The codebooks of
all rounds are kept: since the stamp no entry has come closer than the length of its net
displacement, which is shorter than the sum of its moves in between. Only parts that this
bound can't settle are compared with all entries again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_analytics.functions.tables import StepTables

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Components become whole numbers of this fraction, within a range where sums stay exact.
SCALE = 1024
LARGEST = 1 << 22
_SALTS = 32

_STATE = pa.schema([("vec_id", pa.int64()), ("label", pa.string()), ("x", pa.list_(pa.int32())),
                    ("code", pa.list_(pa.int32())), ("others", pa.list_(pa.float64())),
                    ("stamp", pa.list_(pa.int32())), ("error", pa.int64())])
_STATE_DDL = ("vec_id long, label string, x array<int>, code array<int>, others array<double>, "
              "stamp array<int>, error long")


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel(), type=kind))


def nearest_entries(x: np.ndarray, history: list[np.ndarray], code: np.ndarray | None,
                    others: np.ndarray | None, stamp: np.ndarray | None):
    """(code, others, stamp, squared distance, rescanned) of one part of many vectors.

    ``history`` holds this part's codebook in every round so far; the last one counts. Without
    an earlier code every row is compared with all entries. Ties go to the lower entry.
    """
    now, book = len(history) - 1, history[-1]
    if code is None:
        rest = np.ones(len(x), dtype=bool)
        code, stamp = np.zeros(len(x), dtype=np.int32), np.zeros(len(x), dtype=np.int32)
        others, own = np.zeros(len(x)), np.zeros(len(x))
    else:
        code, stamp, others = code.copy(), stamp.copy(), others.copy()
        own = ((x - book[code]) ** 2).sum(axis=1)
        moved = np.sqrt(np.array([((book - then) ** 2).sum(axis=1) for then in history]))
        order = np.argsort(-moved, axis=1)
        first, second = order[:, 0], order[:, min(1, len(book) - 1)]
        most = np.where(code == first[stamp], moved[stamp, second[stamp]],
                        moved[stamp, first[stamp]])
        rest = ~(np.sqrt(own) < (others - most) * (1 - 1e-9) - 1e-6)
    some = x[rest]
    if len(some):
        apart = (some ** 2).sum(axis=1)[:, None] - 2 * (some @ book.T) + (book ** 2).sum(axis=1)
        best = apart.argmin(axis=1)
        at = np.arange(len(some))
        own[rest], code[rest] = apart[at, best], best
        apart[at, best] = np.inf
        others[rest], stamp[rest] = np.sqrt(apart.min(axis=1)), now
    return code, others, stamp, own, int(rest.sum())


def _assigner(history: list[np.ndarray], fresh: bool) -> Callable:
    """A function over Arrow batches that gives every part its nearest entry."""
    parts, entries, width = history[0].shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 8192):
                batch = whole.slice(at, 8192)
                x = _rows(batch.column("x"), parts * width)
                cut = x.reshape(len(x), parts, width).astype(np.float64)
                old = [None] * 3 if fresh else [
                    _rows(batch.column(c), parts) for c in ("code", "others", "stamp")]
                done = [nearest_entries(cut[:, p], [h[p] for h in history],
                                        *(None if c is None else c[:, p] for c in old))
                        for p in range(parts)]
                code, others, stamp, own, _ = zip(*done, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("label"), _lists(x, pa.int32()),
                     _lists(np.stack(code, 1), pa.int32()), _lists(np.stack(others, 1), pa.float64()),
                     _lists(np.stack(stamp, 1), pa.int32()),
                     pa.array(sum(own).astype(np.int64))], schema=_STATE)

    return run


def _summer(shape: tuple[int, int, int]) -> Callable:
    """A function over Arrow batches that adds up the parts of every entry, once a task."""
    parts, entries, width = shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), dtype=np.int64)
        for batch in batches:
            x, code = _rows(batch.column("x"), parts * width), _rows(batch.column("code"), parts)
            cut = np.ones((len(x), parts, width + 1), dtype=np.int64)
            cut[:, :, :width] = x.reshape(len(x), parts, width)
            for p in range(parts):
                np.add.at(sums[p], code[:, p], cut[:, p])
        slot = np.flatnonzero(np.repeat(sums[:, :, -1].ravel() > 0, width + 1))
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(sums.ravel()[slot])],
                                         names=["slot", "total"])

    return run


def _next_books(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every used entry becomes the mean of its parts, rounded down."""
    parts, entries, width = books.shape
    totals = np.zeros(parts * entries * (width + 1), dtype=np.int64)
    for slot, total in (state.select("x", "code").mapInArrow(
            _summer(books.shape), "slot long, total long")
            .groupBy("slot").agg(F.sum("total")).collect()):
        totals[slot] = total
    totals = totals.reshape(parts, entries, width + 1)
    sizes = totals[:, :, -1:]
    return np.where(sizes > 0, totals[:, :, :-1] // np.maximum(sizes, 1), books).astype(np.float64)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label (as text) and the components as whole numbers of 1/1024, rounded down.

    Vectors that are null or empty or hold null or non-finite components are left out.
    Components beyond ±4096 count as that limit.
    """
    usable = (F.size("embedding") > 0) & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (
        F.abs(v) < float("inf")))
    whole = F.transform("embedding", lambda v: F.floor(F.greatest(F.least(
        v.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int"))
    return vectors.filter(F.col("embedding").isNotNull()).filter(F.coalesce(usable, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
        whole.alias("x"))


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The codes of all usable vectors and the codebooks (part, entry, position).

    The codes have vec_id, label (as text), ``code`` (array<int>, one entry a part) and
    ``error``, the squared distance to what the code stands for. Codebooks start from the
    vectors with the smallest ids; there are fewer entries when there are fewer vectors. The
    length of the first vector counts: vectors of another length are left out, and a length
    that the parts don't divide is filled up with zeros. Repeated rows count as often as they
    occur. Without usable vectors both results are empty.
    """
    tables = StepTables(vectors.sparkSession)
    rows = whole_vectors(vectors)
    order = ["vec_id", "x"]
    head = rows.orderBy(*order).select(F.size("x")).first()
    length = head[0] if head else 0
    rows = rows.filter(F.size("x") == length)
    width = -(-length // parts)
    if width * parts > length:
        rows = rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0), width * parts - length)))
    seeds = [r.x for r in rows.orderBy(*order).limit(entries).collect()]
    if not seeds:
        empty = vectors.sparkSession.createDataFrame([], _STATE_DDL)
        return empty.select("vec_id", "label", "code", "error"), np.zeros((parts, 0, 0))
    history = [np.array(seeds, dtype=np.float64).reshape(-1, parts, width).transpose(1, 0, 2)]
    state = tables.write(rows.mapInArrow(_assigner(history, True), _STATE_DDL))
    for _ in range(rounds):
        history.append(_next_books(state, history[-1]))
        last, state = state, tables.write(state.mapInArrow(_assigner(history, False), _STATE_DDL))
        tables.drop(last)
    return state.select("vec_id", "label", "code", "error"), history[-1]


def with_group_total(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Adds the sum of ``value`` over all rows with an equal (or no) ``group``.

    The totals are spread over salts, so that a group with a large share of the rows is dealt
    to many tasks.
    """
    key = F.struct(F.col(group).isNull(), F.coalesce(group, F.lit("")))
    totals = rows.groupBy(key.alias("_group")).agg(F.sum(value).alias(name)).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    salted = rows.withColumns({"_group": key, "_salt": F.pmod(F.hash("vec_id"), F.lit(_SALTS))})
    return salted.join(totals, ["_group", "_salt"]).drop("_group", "_salt")


def embedding_codes(spark, data_dir: str) -> DataFrame:
    """Codes of all embeddings of a folder's tables, with their errors and the codebooks' digest."""
    codes, books = compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    listed = ",".join(map(str, books.astype(np.int64).ravel().tolist()))
    return with_group_total(codes, "label", "error", "label_error").select(
        "vec_id", F.lower(F.array_join(F.transform(
            "code", lambda c: F.lpad(F.hex(c), 2, "0")), "")).alias("code"), "error",
        "label_error", F.lit(hashlib.sha256(listed.encode()).hexdigest()).alias("codebooks_sha256"))
