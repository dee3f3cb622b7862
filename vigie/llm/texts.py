"""Apply a function of whole texts to the rows of a table, batch by batch.

Batches stay in Arrow, so a filter returns every column as it came, whatever its
name or type.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

Texts = Sequence[str | None]
#: Bytes of text that are turned into Python strings at a time; a longer text stands alone.
PART_BYTES = 2 << 20


def text_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """The batches in parts of about PART_BYTES of ``text``, each with its texts."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // PART_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for first, last in zip(cuts[:-1], cuts[1:]):
            if last > first:
                some = batch.slice(first, last - first)
                yield some, some.column("text").to_pylist()


def filter_by_text(rows: DataFrame, keep: Callable[[Texts], np.ndarray]) -> DataFrame:
    """The rows for whose ``text`` the function says true; all columns unchanged."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_parts(batches):
            yield part.filter(pa.array(np.asarray(keep(texts), bool)))

    return rows.mapInArrow(run, rows.schema)


def map_texts(rows: DataFrame, keys: str | Sequence[str], columns: str,
              describe: Callable[[Texts], tuple[np.ndarray | None, list[pa.Array]]]) -> DataFrame:
    """Columns that the function makes of each batch of texts, beside the rows' ``keys``.

    It returns the columns named in ``columns`` (as a DDL string) and the places of the texts
    that they belong to, or None for one row each. Keys keep their types.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    kinds = dict(rows.dtypes)
    names = [*keys, *(part.split()[0] for part in columns.split(", "))]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_parts(batches):
            places, made = describe(texts)
            own = [part.column(key) for key in keys]
            if places is not None:
                own = [column.take(pa.array(places, pa.int64())) for column in own]
            yield pa.RecordBatch.from_arrays([*own, *made], names=names)

    return rows.select(*keys, "text").mapInArrow(run, ", ".join([*(f"`{key}` {kinds[key]}" for key in keys), columns]))
