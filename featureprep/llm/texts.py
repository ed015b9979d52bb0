"""Running a Python kernel over the texts of a table, in bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featureprep.session import ensure_package

_held: tuple = (None, None)


def held_in_process(build: Callable, source):
    """``build(source)``, kept in this Python process until another is asked for.

    Spark reuses its Python processes, so what one task has learned serves the
    next.  Only one such object is alive, which bounds the memory of a process
    that works for several operators in turn.
    """
    global _held
    if _held[0] != (build, source):
        _held = (None, None)
        _held = ((build, source), build(source))
    return _held[1]


class Recent:
    """Values of many keys, made when first asked for and remembered while in use.

    After every ``limit`` remembered values, those that were not asked for since the
    last time are forgotten.  Frequent keys stay, and memory is bounded.  Keys are
    strings; long ones are never remembered.  A value is never None.
    """

    def __init__(self, make: Callable[[str], object], limit: int = 300_000):
        self._make, self._limit = make, limit
        self._new: dict[str, object] = {}
        self._old: dict[str, object] = {}

    def __getitem__(self, key: str):
        value = self._new.get(key)
        if value is None:
            value = self._old.get(key)
            if value is None:
                value = self._make(key)
            if len(key) <= 64:
                if len(self._new) >= self._limit:
                    self._old, self._new = self._new, {}
                self._new[key] = value
        return value

    def get_all(self, keys: list[str]) -> list:
        found = list(map(self._new.get, keys))
        at = -1
        with suppress(ValueError):  # no further key is new
            while True:
                at = found.index(None, at + 1)
                found[at] = self[keys[at]]
        return found


# Rows whose texts are Python objects at the same time, at most.
SLICE_ROWS = 1000


def map_texts(docs: DataFrame, id_col: str, text_col: str,
              make_kernel: Callable[[], Callable[[list, list[str]], dict | None]],
              schema: str) -> DataFrame:
    """Apply a kernel to ``(ids, texts)`` and return its columns.

    Only the two named columns are read, so other columns cannot clash with the
    result's.  A null text reaches the kernel as an empty string.
    ``make_kernel`` runs once per task; the kernel gets up to ``SLICE_ROWS``
    rows and returns a dictionary of equally long columns in ``schema``'s order.
    """
    ensure_package(docs.sparkSession)
    out_type = StructType.fromDDL(schema)

    def run(batches: Iterator):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        out = to_arrow_schema(out_type)
        kernel = make_kernel()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                columns = kernel(part.column(0).to_pylist(), part.column(1).to_pylist())
                if columns is not None:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(columns.values(), out)], schema=out)

    narrow = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")))
    return narrow.mapInArrow(run, out_type)
