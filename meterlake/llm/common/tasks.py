"""Run this package's Python code on Arrow batches in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import meterlake
from meterlake.llm.common.storage import create_scratch_folder

# A batch of output rows: one NumPy array, Arrow array or list per schema column.
Columns = Sequence

_contexts_with_package = WeakSet()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Stream the Arrow batches of each partition through `func`."""
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    run.__name__ = getattr(func, "func", func).__name__
    return df.mapInArrow(run, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by `key` and apply `func` to each group. The caller must keep groups small."""
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(group: pa.Table) -> pa.Table:
        return pa.table(list(func(group)), schema=arrow_schema)

    return df.groupBy(key).applyInArrow(run, schema)


def map_column(
    column: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to batches of `column` as an Arrow UDF that returns `return_type`."""
    _ship_package(SparkSession.active())

    def run(values: pa.Array) -> pa.Array:
        return func(values)

    return F.arrow_udf(run, return_type)(column)


def _ship_package(spark: SparkSession) -> None:
    """Distribute the package so workers can import it even if it is not installed there."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    package = Path(meterlake.__file__).parent
    # If the package is not a directory, it came from an archive that `--py-files` already shipped.
    if package.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        folder = create_scratch_folder(spark, "code")
        sc.addPyFile(folder.add_file("meterlake_modules.zip", zip_buffer.getvalue()))
    _contexts_with_package.add(sc)
