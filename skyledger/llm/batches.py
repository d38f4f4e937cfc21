"""Functions over Arrow batches: adding columns to a DataFrame, and working on whole groups of sorted rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType, _parse_datatype_string


def with_arrow_columns(
    df: DataFrame, added: str, compute: Callable[[], Callable[[pa.RecordBatch], Mapping[str, pa.Array]]]
) -> DataFrame:
    """``df`` with the columns of the DDL string ``added``, which replace columns of the same name.

    ``compute`` is called once in each task, where it may load models, and returns the function that
    turns a batch of rows into the added columns. Rows keep their order, and nothing is shuffled.
    """
    new = _parse_datatype_string(added)
    names = {name.lower() for name in new.names}
    kept = [field for field in df.schema.fields if field.name.lower() not in names]
    schema = StructType(kept + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = compute()
        for batch in batches:
            columns = function(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column(field.name) for field in kept] + [columns[name] for name in new.names],
                names=schema.names,
            )

    return df.mapInArrow(run, schema)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of sorted batches as tables that never cut a group of equal ``keys`` in two."""
    rest = None
    for batch in chain(batches, [None]):
        tables = [rest] if rest else []
        tables += [pa.Table.from_batches([batch])] if batch else []
        if not tables:
            continue
        table = pa.concat_tables(tables).combine_chunks()
        if batch is None:
            yield table
            return
        columns = [table[name].to_numpy() for name in keys]
        change = np.flatnonzero(np.any([x[1:] != x[:-1] for x in columns], axis=0))
        last = int(change[-1]) + 1 if len(change) else 0
        if last:
            yield table.slice(0, last)
        rest = table.slice(last)


def ranges(lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All integers of the half-open ranges, and the range that each belongs to."""
    sizes = hi - lo
    owner = np.repeat(np.arange(len(lo)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + lo[owner], owner
