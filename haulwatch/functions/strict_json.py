"""Strict JSON parsing: trailing content is rejected and quoted numbers are not coerced.

Values are Spark variants, which preserve the original JSON types.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatch.functions import ColumnOrName
from haulwatch.session import set_defaults


def parse_json_object(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse ``json_col`` into the variant column ``output_col``.

    The result is null unless the input is exactly one JSON object. For duplicate keys, the last
    value is used.
    """
    set_defaults(df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"})
    # Spark stops parsing after the first value. To detect trailing content, wrap the input in an
    # array with its own hash as a sentinel, then check that the second element is that hash.
    sentinel = F.xxhash64(json_col)
    wrapped = F.concat(
        F.lit("["), F.col(json_col), F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    parsed = F.when(F.col(json_col).rlike(r"\A[ \t\r\n]*\{"), F.try_parse_json(wrapped))

    def unwrap(arr: Column) -> Column:
        return F.when(
            F.try_variant_get(arr, "$[1]", "bigint") == sentinel, get_field(arr, "$[0]")
        )

    # Using a generator stops the optimizer from inlining the parse into every downstream filter.
    return df.withColumn(output_col, F.explode(F.transform(F.array(parsed), unwrap)))


def get_field(value: ColumnOrName, path: str) -> Column:
    """Return the variant at a path such as ``$.location.lat``, or null if the path is missing."""
    return F.try_variant_get(value, path, "variant")


def is_missing(value: Column) -> Column:
    """Check whether a value is absent or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def as_integer(value: Column) -> Column:
    """Cast a variant to bigint if it holds a 64-bit integer; otherwise return null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Cast a variant to double if it holds any numeric type; otherwise return null."""
    type_name = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(
        type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), value.try_cast("double")
    )


def as_text(value: Column) -> Column:
    """Cast a variant to string if it holds a JSON string; otherwise return null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))
