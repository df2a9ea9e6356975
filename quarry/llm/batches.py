"""Running a Python function over a text column, Arrow batch by Arrow batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarry.session import ship_by_value

ship_by_value(__name__)

# Bytes of text turned into Python objects at one time (one text at least).
SLICE_BYTES = 1 << 20


def slices(texts: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    """(first row, number of rows) of parts with at most ``most`` bytes of text."""
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(total):
        end = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + most, side="right")))
        yield at, end - at
        at = end


def as_records(df: DataFrame, text: str) -> DataFrame:
    """Whole rows as one column ``record``, beside their ``text``, so that no computed
    column can take the place of one of theirs."""
    return df.select(F.struct(*[df[c] for c in df.columns]).alias("record"), df[text].alias("text"))


def map_texts(df: DataFrame, text: str, keep: Sequence[str], fields: str,
              start: Callable[[], Callable[[list[str]], list[tuple]]], slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Columns ``keep`` of ``df`` with the columns ``fields`` computed from its
    column ``text``; a null text counts as empty.

    ``start`` runs once in each task, where it can build lookup tables, and
    returns the function that maps a list of texts to one tuple for each text.
    A new field replaces a kept column of the same name. No row moves between
    partitions.
    """
    made = StructType.fromDDL(fields)
    kept = [c for c in keep if c not in made.names]
    schema = StructType([df.schema[c] for c in kept] + list(made))
    arrow = to_arrow_schema(schema)
    types = [arrow.field(name).type for name in made.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = None
        for batch in batches:
            compute = compute or start()
            for at, n in slices(batch.column(len(kept)), slice_bytes):
                part = batch.slice(at, n)
                rows = compute([t or "" for t in part.column(len(kept)).to_pylist()])
                columns = [pa.array(values, type=kind) for values, kind in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], *columns], schema=arrow)

    return df.select(*kept, df[text].alias("text_to_map")).mapInArrow(run, schema)
