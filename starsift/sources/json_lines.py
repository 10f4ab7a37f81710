"""Reader for JSON Lines exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from starsift.functions.columns import evaluate_once
from starsift.functions.fields import parse_field
from starsift.schema import REVIEW_SCHEMA
from starsift.sources.landing import Paths, is_blank, read_lines
from starsift.sources.tables import write_table

_MALFORMED = "_malformed"
# Matches values Spark may normalise when read as strings: 1.50 becomes 1.5, 1e999 becomes Infinity.
_MAY_BE_REWRITTEN = r'"\s*:\s*(?:[\[{]|-0|-?[0-9]++[.eE])'
# Captures the text before the next number outside a string literal, then the number itself.
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'
# Sentinel prefix for quoted numbers. Uses Unicode noncharacters, which are reserved for internal use.
_NUMBER_MARK = "\ufdd0\ufdef\ufdd1"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _MALFORMED,
}


def read_json_lines(
    spark: SparkSession,
    paths: Paths,
    quarantine: str,
    schema: StructType = REVIEW_SCHEMA,
) -> DataFrame:
    """Return one row for each line that is exactly one JSON object.

    A type mismatch yields null in that column and leaves the rest of the row intact. String
    columns instead accept any value as JSON text, with numbers preserved verbatim and no
    whitespace between tokens. All other non-blank lines are written to ``quarantine`` with
    their file names.
    """
    lines = read_lines(spark, paths)
    line = F.col("line")
    is_single_object = _starts_with_object(line) & _is_single_json_value(line)
    write_table(lines.filter(~is_blank(line) & ~is_single_object), quarantine)

    # Most lines match the schema and are parsed once. The rest are reparsed with numbers quoted as
    # sentinel-prefixed strings, which avoids both number normalisation and type mismatches.
    typed_schema = StructType([*schema.fields, StructField(_MALFORMED, StringType())])
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    marked_line = F.regexp_replace(line, _NEXT_NUMBER, f'$1"{_NUMBER_MARK}$2"')
    matches_schema = F.col("typed")[_MALFORMED].isNull()
    verbatim = F.when(
        ~matches_schema | line.rlike(_MAY_BE_REWRITTEN),
        F.from_json(marked_line, string_schema),
    )
    parsed = (
        lines.withColumn(
            "typed", evaluate_once(F.from_json(line, typed_schema, _STRICT_JSON))
        )
        .filter(
            (matches_schema | _starts_with_object(line)) & _is_single_json_value(line)
        )
        .withColumn("verbatim", evaluate_once(verbatim))
    )
    return parsed.select(*map(_extract_field_value, schema)).toDF(*schema.names)


def _starts_with_object(line: Column) -> Column:
    return F.from_json(line, f"{_MALFORMED} string", _STRICT_JSON)[_MALFORMED].isNull()


def _is_single_json_value(line: Column) -> Column:
    """Check that the leading JSON object has no trailing content, which ``from_json`` ignores.

    This is guaranteed if the first closing brace ends the line. Otherwise, the line is wrapped in
    an array, which must have one element. Appending a second element detects lines that close the
    array early with their own bracket, because the extra element is then not counted.
    """

    def wrapped_array_length(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), line, F.lit(suffix)))

    ends_at_first_brace = line.endswith("}") & (F.instr(line, "}") == F.length(line))
    array_stays_open = ~line.contains("]") | wrapped_array_length(",0]").eqNullSafe(2)
    return ends_at_first_brace | (
        wrapped_array_length("]").eqNullSafe(1) & array_stays_open
    )


def _extract_field_value(field: StructField) -> Column:
    typed_value = F.col("typed")[field.name]
    raw_text = F.col("verbatim")[field.name]
    if isinstance(field.dataType, StringType):
        marked_number_pattern = f'^{_NUMBER_MARK}(.*)|"{_NUMBER_MARK}([^"]*)"'
        verbatim = F.regexp_replace(raw_text, marked_number_pattern, "$1$2")
    elif isinstance(field.dataType, IntegralType):
        verbatim = parse_field(
            F.regexp_extract(raw_text, f"^{_NUMBER_MARK}(.*)", 1), field.dataType
        )
    else:
        return typed_value
    return F.when(F.col("verbatim").isNull(), typed_value).otherwise(verbatim)
