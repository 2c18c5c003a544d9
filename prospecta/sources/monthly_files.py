"""Reading a family of monthly deliveries, one file for each month, as one table.

A delivery is named after its month, such as ``summary_2025_03.csv``, and is a single file
or a folder of parts under that name. Text and Parquet deliveries may be mixed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Comma-separated text as databases and spreadsheets write it: quotes are doubled, a quoted
#: empty value is an empty text, and an unquoted one is null. Spaces and line breaks count.
TEXT_FORMAT = {
    "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}

# The reader puts this mark in place of unquoted empty values and then reads it as null.
_NULL_MARK = "\ue000null\ue000"

_NAME = r"/([^/]*_[0-9]{4}_[0-9]{2})\.(?:csv|parquet)(?:/[^/]*)?$"


def read_monthly_files(spark: SparkSession, folder: str, schema: StructType, name: str = "*") -> DataFrame:
    """Rows of all deliveries in ``folder`` whose name matches ``name`` and ends in a month.

    ``name`` may hold ``*`` wildcards and leaves out the month and the file type. ``origin``, the
    delivery's name, comes before the columns of ``schema``. Other files of the folder are
    ignored; without any delivery the result has no rows.
    """
    month = "_[0-9][0-9][0-9][0-9]_[0-9][0-9]"
    text = spark.read.options(**TEXT_FORMAT, multiLine="true", nullValue=_NULL_MARK).schema(schema)
    found = None
    for reader, kind in ((text.csv, "csv"), (spark.read.schema(schema).parquet, "parquet")):
        try:
            rows = reader(f"{folder.rstrip('/')}/{name}{month}.{kind}")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        rows = rows.select(F.regexp_extract("_metadata.file_path", _NAME, 1).alias("origin"), *schema.fieldNames())
        found = rows if found is None else found.unionByName(rows)
    if found is None:
        found = spark.createDataFrame([], StructType(schema.fields)).select(F.lit("").alias("origin"), "*")
    return found
