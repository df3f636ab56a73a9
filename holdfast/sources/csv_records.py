"""Merge multiline CSV records (quoted fields containing line breaks) without reading a whole file in one task.

The result matches that of a sequential parser: a line that leaves a quoted field open starts a record, which ends on
the next line that closes it. If the quoting is malformed or never closes, or the record has more fields than the
header, only that first line is rejected and parsing resumes on the next.

Two parallel scans emulate that parser. A backward scan finds where each opening line's record would end and whether it
would be valid. A forward scan checks if that line is already inside an earlier record. Only lines with quotes are scanned.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    call_function,
    coalesce,
    col,
    concat,
    expr,
    inline,
    lit,
    struct,
    when,
)

from holdfast.functions.csv import Dialect
from holdfast.sources.workspace import materialize

FILE_KEY_COLUMNS = ("drop_id", "file_path")

# Lines per scan task, and bucket size for the range join of lines to records. Neither affects the result.
LINES_PER_BLOCK = 100_000
_LINES_PER_PAGE = 32


def _with_nearest_marker(
    lines: DataFrame, marker: Column, weight: Column, upwards: bool
) -> DataFrame:
    """Add the last non-null `marker` before each line in scan order, and the sum of `weight` accumulated since it.

    Blocks of lines are scanned in parallel, and the state carried between them is computed from one summary row per block.
    """
    position = -col("line_no") if upwards else col("line_no")
    preceding_lines = (
        Window.partitionBy(*FILE_KEY_COLUMNS, "block")
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_blocks = (
        Window.partitionBy(*FILE_KEY_COLUMNS)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    marker_state = when(
        marker.isNotNull(),
        struct(position.alias("at"), marker.alias("marker"), "passed"),
    )

    def shift_prefix_sum(offset: Column) -> Column:
        return col("mark").withField("passed", col("mark.passed") + offset)

    scanned = (
        lines.withColumn("block", call_function("div", position, lit(LINES_PER_BLOCK)))
        .withColumn("passed", coalesce(F.sum(weight).over(preceding_lines), lit(0)))
        .withColumn("mark", marker_state)
    )
    block_carry = (
        scanned.groupBy(*FILE_KEY_COLUMNS, "block")
        .agg(F.sum(weight).alias("total"), F.max("mark").alias("mark"))
        .withColumn("offset", coalesce(F.sum("total").over(preceding_blocks), lit(0)))
        .withColumn(
            "mark", F.max(shift_prefix_sum(col("offset"))).over(preceding_blocks)
        )
        .select(
            *FILE_KEY_COLUMNS,
            "block",
            "offset",
            shift_prefix_sum(-col("offset")).alias("handed"),
        )
    )
    nearest_marker = coalesce(F.max("mark").over(preceding_lines), "handed")
    weight_since_marker = col("passed") - coalesce("nearest.passed", -col("offset"))
    joined = scanned.join(block_carry, [*FILE_KEY_COLUMNS, "block"]).withColumn(
        "nearest", nearest_marker
    )
    return joined.select(
        *lines.columns, "nearest.marker", weight_since_marker.alias("weight")
    )


def _compute_quote_transitions(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """For each line with a quote, compute the field count if it opens, closes or continues a multiline record."""
    text, quote = col("line_text"), lit('"')

    def count_fields(*parts: Column) -> Column:
        return array_size(dialect.split(concat(*parts)))

    field_counts = struct(
        when(count_fields(text).isNull(), count_fields(text, quote)).alias(
            "opens_with"
        ),
        count_fields(quote, text).alias("closes_with"),
        when(
            count_fields(quote, text).isNull(), count_fields(quote, text, quote)
        ).alias("goes_on_with"),
    )
    return lines.filter(text.contains('"')).select(
        *FILE_KEY_COLUMNS, "line_no", "width", inline(array(field_counts))
    )


def _find_multiline_records(transitions: DataFrame) -> DataFrame:
    """Return the `first_line` and `last_line` of each multiline record. An `is_too_wide` record ends on its first line."""
    ends_field = col("goes_on_with").isNull()
    end_marker = when(
        ends_field, struct("line_no", col("closes_with").isNotNull().alias("closes"))
    )
    added_fields = coalesce("closes_with", "goes_on_with", lit(1)) - 1
    backward_scan = _with_nearest_marker(
        transitions, end_marker, added_fields, upwards=True
    )

    would_close = col("opens_with").isNotNull() & col("marker.closes").eqNullSafe(True)
    opens_record = would_close & (col("opens_with") + col("weight") <= col("width"))
    boundaries = backward_scan.filter(would_close | ends_field).select(
        *FILE_KEY_COLUMNS,
        "line_no",
        when(would_close, col("marker.line_no")).alias("last_line"),
        opens_record.alias("opens"),
        ends_field.alias("ends"),
    )

    # A line that can only open or only end a record sets the parser state. A line that can do both toggles it.
    known_state = expr("if(opens != ends, int(opens), NULL)")
    toggles = expr("int(opens AND ends)")
    forward_scan = _with_nearest_marker(
        materialize(boundaries, "csv-steps"), known_state, toggles, upwards=False
    )
    return forward_scan.filter(
        "last_line IS NOT NULL AND (coalesce(marker, 0) + weight) % 2 = 0"
    ).selectExpr(
        *FILE_KEY_COLUMNS,
        "line_no AS first_line",
        "if(opens, last_line, line_no) AS last_line",
        "NOT opens AS is_too_wide",
    )


def merge_multiline_records(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Merge data lines into one row per record, keyed by its first line number. Requires the header's `width` column.

    Columns other than `line_no` and `line_text` must be constant within a file. Adds `is_too_wide`, which flags the
    first line of a multiline record that was rejected for having too many fields.
    """
    transitions = materialize(
        _compute_quote_transitions(lines.filter("width IS NOT NULL"), dialect),
        "csv-quotes",
    )
    may_span_sql = "min(if(opens_with IS NULL, NULL, line_no)) < max(if(closes_with IS NULL, NULL, line_no)) AS may_span"
    if (
        transitions.groupBy(*FILE_KEY_COLUMNS)
        .agg(expr(may_span_sql))
        .filter("may_span")
        .isEmpty()
    ):
        return lines.withColumn("is_too_wide", lit(False))

    pages_sql = f"explode(sequence(first_line DIV {_LINES_PER_PAGE}, last_line DIV {_LINES_PER_PAGE})) AS page"
    record_ranges = materialize(
        _find_multiline_records(transitions).selectExpr("*", pages_sql), "csv-records"
    )
    join_condition = [
        *[lines[name] == record_ranges[name] for name in FILE_KEY_COLUMNS],
        expr(
            f"line_no DIV {_LINES_PER_PAGE} = page AND line_no BETWEEN first_line AND last_line"
        ),
    ]
    file_columns = [
        name for name in lines.columns if name not in ("line_no", "line_text")
    ]
    multiline_df = (
        lines.join(record_ranges, join_condition)
        .groupBy(
            *[lines[name] for name in file_columns],
            col("first_line").alias("first"),
            "is_too_wide",
        )
        .agg(
            expr(
                r"array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, '\n') AS line_text"
            )
        )
    )
    single_line_df = lines.join(record_ranges, join_condition, "left_anti").withColumn(
        "is_too_wide", lit(False)
    )
    return single_line_df.unionByName(
        multiline_df.withColumnRenamed("first", "line_no")
    )
