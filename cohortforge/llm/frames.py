"""Adding a computed column to Arrow batches while all other columns pass through."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame


def with_columns(batch: pa.RecordBatch, new: dict[str, pa.Array]) -> pa.RecordBatch:
    """batch with the new columns at its end; columns of the same names are replaced."""
    kept = [i for i, n in enumerate(batch.schema.names) if n not in new]
    return pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *new.values()], [*(batch.schema.names[i] for i in kept), *new])


def schema_with(df: DataFrame, new: dict[str, str], without: tuple[str, ...] = ()) -> str:
    """The matching schema: df's columns, then the new ones by name and type."""
    kept = {c: t for c, t in df.dtypes if c not in new and c not in without}
    return ", ".join(f"`{c}` {t}" for c, t in {**kept, **new}.items())
