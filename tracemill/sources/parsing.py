"""Parse raw text lines into typed records.

The format has no header, quoting or padding: every comma is a delimiter, and an empty field is a missing
value. An integer is ASCII digits with an optional sign and must fit its type. A double is a finite decimal
with an optional sign, decimal point and exponent. Anything else in a numeric field is malformed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, split, when

from tracemill.sources.schemas import LogSchema

# Parsing twenty fields in one step generates a method too large for the JIT compiler.
_FIELDS_PER_STEP = 7


def parse_lines(
    lines_df: DataFrame, log: LogSchema, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse ``raw_line`` and add the log's typed columns, optionally limited to ``columns``.

    Empty, missing or malformed fields become null without affecting other fields, and
    extra fields are ignored, so a bad line never fails the job.
    """
    return _with_typed_fields(lines_df, log, columns or log.columns).drop("_fields")


def validate_lines(lines_df: DataFrame, log: LogSchema) -> DataFrame:
    """Parse like ``parse_lines``, adding the first failed rule (``reason``) and the offending ``field_name``.

    Both are null for valid lines. Rules are evaluated in this order: ``blank``,
    ``field_count``, ``bad_number``, ``missing_key``, then ``bad_code`` or ``bad_interval``.
    """
    malformed_clauses = [
        f"WHEN {name} IS NULL AND get(_fields, {i}) != '' THEN '{name}'"
        for i, name in enumerate(log.fields)
    ]
    missing_clauses = [
        f"WHEN {name} IS NULL THEN '{name}'"
        for name in log.fields
        if name in log.required
    ]
    checks_df = _with_typed_fields(lines_df, log, log.columns).selectExpr(
        *lines_df.columns,
        *log.columns,
        f"size(_fields) = {len(log.fields)} AS _complete",
        f"CASE {' '.join(malformed_clauses)} END AS _malformed",
        f"CASE {' '.join(missing_clauses)} END AS _missing",
    )
    reason = (
        when(col("raw_line") == "", "blank")
        .when(~col("_complete"), "field_count")
        .when(col("_malformed").isNotNull(), "bad_number")
        .when(col("_missing").isNotNull(), "missing_key")
    )
    if log.last_code is None:
        reason = reason.when(col("end_time") <= col("start_time"), "bad_interval")
    else:
        reason = reason.when(~col("event_type").between(0, log.last_code), "bad_code")
    field_name = when(col("_complete"), coalesce("_malformed", "_missing"))
    validated_df = _add_optimization_barrier(checks_df).withColumns(
        {"reason": reason, "field_name": field_name}
    )
    return validated_df.drop("_complete", "_malformed", "_missing")


def strict_cast(column: str, sql_type: str) -> str:
    """Build a SQL expression that casts ``column`` to ``sql_type``, yielding null for empty or malformed values.

    Spark's cast also accepts padding, ``NaN``, ``Infinity``, ``1d`` and ``0x1p3``. Checking the first and last characters
    rejects all but hex floats, which are detected by their ``p``. This is much cheaper than a regex per field.
    """
    if sql_type == "string":
        return f"IF({column} != '', {column}, NULL)"
    format_check = f"{column} >= '+' AND {column} < ':' AND contains('0123456789.', substring({column}, -1))"
    if sql_type == "double":
        format_check += (
            f" AND NOT contains({column}, 'p') AND NOT contains({column}, 'P')"
        )
    return f"IF({format_check}, try_cast({column} AS {sql_type}), NULL)"


def _with_typed_fields(
    lines_df: DataFrame, log: LogSchema, columns: Sequence[str]
) -> DataFrame:
    field_index = log.columns.index

    def extract_field(name: str) -> str:
        return f"coalesce(get(_fields, {field_index(name)}), '')"

    def cast_field(name: str) -> str:
        return strict_cast(name, log.fields[name])

    def nullify_non_finite(name: str) -> str:
        return (
            f"IF(abs({name}) < double('Infinity'), {name}, NULL)"
            if log.fields[name] == "double"
            else name
        )

    df = lines_df.withColumn(
        "_fields", split("raw_line", ",", max(map(field_index, columns)) + 2)
    )
    for start in range(0, len(columns), _FIELDS_PER_STEP):
        existing_cols, step_cols = df.columns, columns[start : start + _FIELDS_PER_STEP]
        for build_expr in (extract_field, cast_field, nullify_non_finite):
            df = df.selectExpr(
                *existing_cols, *[f"{build_expr(name)} AS {name}" for name in step_cols]
            )
        df = _add_optimization_barrier(df)
    return df


def _add_optimization_barrier(df: DataFrame) -> DataFrame:
    """Add a no-op generator that blocks predicate pushdown and makes codegen start a new method.

    Without it, the parsing expressions would be duplicated in every filter condition.
    """
    return df.selectExpr("inline(array(struct(*)))")
