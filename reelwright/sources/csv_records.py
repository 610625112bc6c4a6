"""Read CSV files as raw records, for input that may not conform to a schema.

Spark's CSV reader pads or truncates records to fit the schema and does not preserve their order. This reader
preserves each record's text, position and field count. Lines end in LF or CRLF, quoted fields may
contain commas, line feeds and doubled quotes, backslashes are literal, and empty lines are skipped.
A quote opens a quoted field only at the start of the field, and only if it is closed later. Other quotes are literal.

Output columns are ``file_name``, ``modified_at``, ``record_no`` (increasing from 0 for the header), ``record``
and ``fields``. A file with no records produces one row in which the last three are null.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwright.functions.basics import with_pushdown_barrier
from reelwright.functions.numbers import parse_boolean
from reelwright.operators import positions
from reelwright.operators.joins import join_summary
from reelwright.sources.folders import read_folder, uri_to_path
from reelwright.sources.line_files import number_lines
from reelwright.storage import checkpoint

# Files above this size are read line by line in parallel, producing the same records.
WHOLE_FILE_BYTES = 32 << 20

# Possessive quantifiers keep matching linear and avoid stack overflows for fields of any length.
_FIELD = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_LINE_LEFT_OPEN = r'\A(?:(?:"[^"]*+")*+(?!")[^,]*+,)*+(?:"[^"]*+")*+"[^"]*+\z'

# Each value sets a bit per compatible type. A column's inferred type is the first compatible with all its values.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "boolean": 8}


def split_records(files: DataFrame) -> DataFrame:
    """Split a batch or streaming DataFrame with one row per file into CSV records."""
    # As in Spark's line reader, a byte order mark is skipped and the trailing line feed is optional.
    text = F.concat(F.regexp_replace("file_text", "\\A\ufeff", ""), F.lit("\n"))
    records = F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD), 1), "")
    numbered = F.posexplode_outer(records).alias("record_no", "record")
    return _with_fields(files.select("file_name", "modified_at", numbered))


def read_records(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read CSV records from the files in ``folder`` whose names match ``pattern``, regardless of file size."""
    records = split_records(read_folder(spark, folder, pattern, WHOLE_FILE_BYTES))
    lines = spark.read.text(str(folder), lineSep="\n", pathGlobFilter=pattern)
    large_file_lines = lines.filter(F.col("_metadata.file_size") > WHOLE_FILE_BYTES)
    return (
        records
        if large_file_lines.isEmpty()
        else records.unionByName(_merge_multiline_records(large_file_lines))
    )


def compatible_type_mask(field: Column) -> Column:
    """Return a bitmask of the types compatible with an untrimmed field (null if empty). Aggregate with ``bit_and``."""
    int_bit, bigint_bit, double_bit, boolean_bit = _TYPE_BITS.values()
    integer_value = F.when(field.rlike(r"\A[+-]?[0-9]+\z"), field.try_cast("bigint"))
    return (
        F.when(field == "", None)
        .when(
            integer_value.between(-(2**31), 2**31 - 1),
            int_bit | bigint_bit | double_bit,
        )
        .when(integer_value.isNotNull(), bigint_bit | double_bit)
        .when(field.rlike(r"\A([+-]?[0-9]+(\.[0-9]+)?|NaN)\z"), double_bit)
        .when(parse_boolean(field).isNotNull(), boolean_bit)
        .otherwise(0)
    )


def narrowest_type(type_mask: Column) -> Column:
    """Return the name of the narrowest type in the bitmask, ``empty`` if it is null, or ``string`` if it is zero."""
    inferred_type = F.when(type_mask.isNull(), "empty")
    for type_name, bit in _TYPE_BITS.items():
        inferred_type = inferred_type.when(type_mask.bitwiseAND(bit) != 0, type_name)
    return inferred_type.otherwise("string")


def _with_fields(records: DataFrame) -> DataFrame:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    record = F.col("record")
    quote_aware_fields = F.transform(
        F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1),
        unquote,
    )
    fields = F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )
    numbered = records.withColumn("record_no", F.col("record_no").cast("bigint"))
    return numbered.withColumn("fields", with_pushdown_barrier(fields))


def _merge_multiline_records(text_scan: DataFrame) -> DataFrame:
    """Reassemble records that span multiple lines because of quoted line feeds.

    The ``odd`` flag marks lines that open or close a multiline record, so its prefix sum determines
    whether a line belongs to such a record, and to which one.
    """
    file_name = F.substring_index(uri_to_path(F.col("uri")), "/", -1)
    lines = number_lines(
        text_scan, {"file_name": file_name, "modified_at": F.col("modified_at")}
    )
    lines = positions.add_prefix_sum(
        checkpoint(_flag_quote_transitions(lines)),
        ["file_name"],
        "pos",
        F.col("odd"),
        "odd_before",
    )
    # Key single-line records by position, and the k-th multiline record by -1 - k.
    record_id = F.expr("if(odd = 0 AND odd_before % 2 = 0, pos, -1 - odd_before div 2)")
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("pos", "text")))["text"], "\n"
    )
    records = checkpoint(
        lines.groupBy("file_name", "modified_at", record_id.alias("record_id"))
        .agg(
            F.min("pos").alias("pos"),
            F.regexp_replace(text, r"\r\z", "").alias("record"),
        )
        .filter(F.col("record") != "")
    )
    numbered = positions.number_rows(records, ["file_name"], "pos", "record_no")
    return _with_fields(
        numbered.select("file_name", "modified_at", "record_no", "record")
    )


def _flag_quote_transitions(lines: DataFrame) -> DataFrame:
    """Add ``odd``, which is 1 if a line starts inside quotes and ends outside, or vice versa.

    Each line is parsed from both possible start states. Its end state is either a constant (``fixed``)
    or the start state, inverted if ``flip`` is set. These transitions are composed with a prefix scan,
    first within blocks of lines and then across the blocks of each file.
    """
    text = F.col("text")
    last_quotes = (
        lines.filter(text.contains('"'))
        .groupBy("file_name")
        .agg(F.max("pos").alias("last_quote"))
    )
    # Treat unclosed quotes as literal text.
    can_close = F.coalesce(F.col("pos") < F.col("last_quote"), F.lit(False))
    from_outside, from_inside = (
        (can_close & F.concat(F.lit(prefix), text).rlike(_LINE_LEFT_OPEN)).cast("int")
        for prefix in ("", '"')
    )
    parsed = join_summary(
        lines, last_quotes, ["file_name"], spread_by="pos"
    ).withColumns(
        {
            "from_outside": from_outside,
            "from_inside": from_inside,
            "block": F.shiftright("pos", positions.BLOCK_BITS),
        }
    )
    transitions = parsed.selectExpr(
        "*",
        "if(from_outside = from_inside, from_outside, NULL) AS fixed",
        "int(from_outside > from_inside) AS flip",
    )
    block_keys = ["file_name", "block"]
    within_block = _accumulate_quote_transitions(transitions, block_keys, "pos")
    block_totals = within_block.groupBy(*block_keys).agg(
        *(F.max_by(name, "pos").alias(name) for name in ("fixed", "flip"))
    )
    entry_state = F.lag(_final_quote_state(F.lit(0)), 1, 0).over(
        Window.partitionBy("file_name").orderBy("block")
    )
    block_states = _accumulate_quote_transitions(
        block_totals, ["file_name"], "block"
    ).select(*block_keys, entry_state.alias("entry"))
    end_state = _final_quote_state(F.col("entry"))
    start_state = F.coalesce(
        F.lag(end_state).over(Window.partitionBy(*block_keys).orderBy("pos")), "entry"
    )
    return within_block.join(block_states, block_keys).select(
        *lines.columns, (start_state != end_state).cast("int").alias("odd")
    )


def _accumulate_quote_transitions(
    transitions: DataFrame, partition_cols: list[str], order: str
) -> DataFrame:
    """Replace ``fixed`` and ``flip`` with the cumulative transition up to and including the current row."""
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_flip_counts = transitions.withColumn(
        "flips", F.sum("flip").over(running_window)
    )
    fixed = F.last(
        F.col("fixed") + F.col("flip") - F.col("flips"), ignorenulls=True
    ).over(running_window)
    return with_flip_counts.withColumns({"fixed": fixed, "flip": F.col("flips")}).drop(
        "flips"
    )


def _final_quote_state(start: Column) -> Column:
    return F.pmod(F.coalesce("fixed", start) + F.col("flip"), F.lit(2))
