"""Run vectorized code on size-bounded batches inside Spark tasks."""

from __future__ import annotations

import re
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from threading import Lock
from urllib.parse import quote
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import daybook
from daybook.llm.arrays import RaggedArray
from daybook.storage.paths import Location, SharedPath
from daybook.storage.scratch import create_scratch_dir

BATCH_BYTES = 2 << 20

Columns = Sequence[pa.Array | np.ndarray]

_SHIP_LOCK = Lock()
_SHIPPED_TO = WeakSet()


def resolve_uri(spark: SparkSession, location: Location) -> str:
    """Resolve a location to a URI that ``pyarrow.fs.FileSystem.from_uri`` accepts on any node."""
    return re.sub("^s3a:", "s3:", _hadoop_uri(SharedPath(spark, location)))


def _hadoop_uri(path: SharedPath) -> str:
    return quote(str(path.absolute), safe=":/@")


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so that executors can import it without having it installed."""
    with _SHIP_LOCK:
        if spark.sparkContext in _SHIPPED_TO:
            return
        package_dir = Path(daybook.__file__).parent
        buffer = pa.BufferOutputStream()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_path = create_scratch_dir(spark, "code") / "daybook-modules.zip"
        zip_path.publish(buffer.getvalue().to_pybytes())
        spark.sparkContext.addPyFile(_hadoop_uri(zip_path))
        _SHIPPED_TO.add(spark.sparkContext)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size to the executors. Each worker caches its copy across tasks."""
    ship_library(spark)
    return spark.sparkContext.broadcast(value)


def sanitize_text(column: str) -> Column:
    """Apply the text cleanup all operators use: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def slice_by_bytes(values: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Split a string or binary array into slices of at most ``max_bytes``. An oversized value gets its own slice."""
    offsets = RaggedArray.of_bytes(values).offsets
    start = 0
    while start < len(values):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Columns],
    output_ddl: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns declared in ``output_ddl``, replacing existing columns with the same names.

    ``compute`` receives batches of ``input_col``, a non-null string or binary column, and returns one
    array per output column. No other column leaves the JVM, and no shuffle is required.
    """
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_type(schema))
    broadcast_fn = share(df.sparkSession, compute)

    @F.arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_by_bytes(batch, max_bytes):
                columns = zip(
                    broadcast_fn.value(batch[batch_slice]), fields, strict=True
                )
                yield pa.StructArray.from_arrays(
                    [pa.array(c).cast(f.type) for c, f in columns], fields=fields
                )

    # Without the explode, a filter on a new column would be pushed down and evaluate the UDF again.
    result_col = unique_column_name(df, "_result")
    df = df.withColumn(result_col, F.explode_outer(F.array(compute_udf(input_col))))
    return df.drop(*schema.names).select("*", f"{result_col}.*").drop(result_col)
