"""Helpers for adding result columns to a DataFrame without column name collisions."""

import typing
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

MAX_DOC_ID = 2**63 - 1

# Names of the columns returned by ``row_key``.
ROW_KEY = ["doc", "text_hash"]


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def other_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the columns of ``df`` that are not in ``names``, ignoring case."""
    excluded = {name.lower() for name in names}
    return [name for name in df.columns if name.lower() not in excluded]


def id_nulls_last(id_col: str) -> Column:
    """Return the document id, replacing nulls with ``MAX_DOC_ID`` so they sort last."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(MAX_DOC_ID))


def row_key(id_col: str, text_col: str) -> list[Column]:
    """Return a non-null composite key that distinguishes different texts with the same id."""
    return [id_nulls_last(id_col).alias("doc"), F.xxhash64(text_col).alias("text_hash")]


def pack_rows(df: DataFrame, *working_cols: Column) -> DataFrame:
    """Select ``working_cols``, packing the input columns into a ``row`` struct to avoid name collisions."""
    return df.select(F.struct("*").alias("row"), *working_cols)


def unpack_rows(
    packed_df: DataFrame,
    original_df: DataFrame,
    new_cols: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Restore the columns that ``pack_rows`` packed from ``original_df`` and append ``new_cols``."""
    new_cols = new_cols or {}
    passthrough_cols = other_columns(original_df, new_cols)
    # Assign names last, or a new expression could resolve to an input column instead of a working column of the same name.
    return packed_df.select(
        *(F.col("row")[name] for name in passthrough_cols), *new_cols.values()
    ).toDF(*passthrough_cols, *new_cols)


def prepare_for_skew_join(aggregated_df: DataFrame, key: str) -> DataFrame:
    """Prepare a DataFrame aggregated by an integer ``key`` for a join whose other side is skewed.

    Adaptive query execution only splits skewed partitions if both sides are shuffled for the join.
    The no-op XOR hides from the planner that the aggregate is already partitioned by the join key.
    """
    return aggregated_df.withColumn(key, F.col(key).bitwiseXOR(0))


def sanitize_utf8(text: Column | str) -> Column:
    """Replace malformed UTF-8 sequences so that Python can decode the text."""
    return F.make_valid_utf8(
        (F.col(text) if isinstance(text, str) else text).cast("string")
    )


def add_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    schema: str,
    compute: Callable[[Iterator], Iterable[Sequence]],
) -> DataFrame:
    """Add the columns in ``schema`` with an Arrow UDF that receives only ``inputs``. No shuffle is required.

    ``compute`` is called once per partition with an iterator of Arrow arrays, or of tuples of arrays
    for multiple inputs. It yields the new columns' values in row order, in batches of any size.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    # Spark infers the UDF type from these type hints.
    def compute_columns(
        batches: typing.Iterator[pa.Array],
    ) -> typing.Iterator[pa.Array]:
        for columns in compute(batches):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    result_struct = F.arrow_udf(compute_columns, output_schema)(*inputs)
    # The inline generator blocks filter pushdown, which would otherwise evaluate the UDF a second time.
    return df.select(
        *map(quoted, other_columns(df, output_schema.names)),
        F.inline(F.array(result_struct))
    )
