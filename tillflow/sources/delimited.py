"""Parse CSV lines into typed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from tillflow.functions.documents import evaluate_once
from tillflow.schemas import STRING, build_schema


def parse_delimited(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the CSV text in ``value``, adding the fields of ``schema`` and a ``readable`` validity flag.

    A line is invalid if it has a missing, extra, empty or mistyped field, or a non-finite double.
    Supports both batch and streaming DataFrames.
    """
    options = {"columnNameOfCorruptRecord": "_corrupt"}
    parsed_row = F.from_csv(
        "value", build_schema(schema, _corrupt=STRING).toDDL(), options
    )
    parsed_df = lines_df.select(
        "value", evaluate_once(parsed_row).alias("_row")
    ).select("value", "_row.*")
    is_valid = F.isnull("_corrupt")
    for field in schema:
        is_valid &= F.isnotnull(field.name)
        if isinstance(field.dataType, DoubleType):
            is_valid &= F.abs(field.name) < float("inf")
    return parsed_df.withColumn("readable", is_valid).drop("_corrupt")
