"""Schema inference for TSV files, based on a full scan of their values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from starsift.functions.dates import parse_date
from starsift.functions.fields import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    starts_like_number,
)
from starsift.schema import REVIEW_SCHEMA
from starsift.sources.landing import (
    Paths,
    read_common_header,
    parse_records,
    read_lines,
    explode_fields,
    with_fields,
)

# One bit per candidate type, in order of preference. Any value is compatible with string.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8}


def read_tsv_inferred(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read TSV files that share a header, inferring their schema.

    This takes one more scan than reading with an explicit schema.
    """
    lines = read_lines(spark, paths)
    return parse_records(lines, infer_schema(lines, read_common_header(lines)))


def infer_schema(lines: DataFrame, names: Sequence[str]) -> StructType:
    """Infer a common schema for files whose header lists the given column names."""
    string_schema = StructType([StructField(name, StringType()) for name in names])
    inferred_types = dict(_infer_types(lines, string_schema, []).collect())
    return StructType(
        [
            StructField(name, DataType.fromDDL(inferred_types[index]))
            for index, name in enumerate(names)
        ]
    )


def compare_types(lines: DataFrame, schema: StructType = REVIEW_SCHEMA) -> DataFrame:
    """Compare the narrowest compatible type with the declared type for each file and column."""
    index = F.col("index")
    declared_type = F.lit([field.dataType.simpleString() for field in schema])[index]
    return _infer_types(lines, schema, ["file_name"]).select(
        "file_name",
        F.lit(schema.names)[index].alias("column_name"),
        (index + 1).alias("position"),
        "inferred_type",
        declared_type.alias("declared_type"),
        (F.col("inferred_type") != declared_type).alias("differs"),
    )


def _infer_types(
    lines: DataFrame, schema: StructType, group_by: Sequence[str]
) -> DataFrame:
    type_masks = (
        explode_fields(with_fields(lines, schema), len(schema))
        .groupBy(*group_by, "index")
        .agg(F.bit_and(_compatible_type_mask(F.col("field"))).alias("fits"))
    )
    candidates = [
        F.when(F.col("fits").bitwiseAND(bit) != 0, name)
        for name, bit in _TYPE_BITS.items()
    ]
    narrowest_type = F.coalesce(*candidates, F.lit("string"))
    return type_masks.select(*group_by, "index", narrowest_type.alias("inferred_type"))


def _compatible_type_mask(field: Column) -> Column:
    """Return a field's ``_TYPE_BITS`` mask, or null (matches any type) if missing or empty."""
    # A failed cast throws internally, which is slow, so check the int range on the bigint value.
    bigint_value = field.try_cast("bigint")
    integer_mask = (
        F.when(
            bigint_value.between(-(2**31), 2**31 - 1),
            _type_mask("int", "bigint", "double"),
        )
        .when(bigint_value.isNotNull(), _type_mask("bigint", "double"))
        .otherwise(_type_mask("double"))
    )
    mask = (
        F.when(~starts_like_number(field), 0)
        .when(field.rlike(INTEGER_PATTERN), integer_mask)
        .when(field.rlike(NUMBER_PATTERN), _type_mask("double"))
        .when(parse_date(field).isNotNull(), _type_mask("date"))
        .otherwise(0)
    )
    return F.when(field != "", mask)


def _type_mask(*type_names: str) -> int:
    return sum(_TYPE_BITS[name] for name in type_names)
