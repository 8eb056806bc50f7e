"""File readers with declared schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from etlcraft.operators.projection import quoted
from etlcraft.sinks import fs

# What a null looks like on read: a bare empty field.  A quoted empty field
# stays the empty string, because this marker never occurs in real text.
_NO_SUCH_TEXT = "\u0000"

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": _NO_SUCH_TEXT,
    "encoding": "UTF-8",
}


def _decoded(uri: str) -> "F.Column":
    """A path or name that Spark reports percent-encoded, as it is in the store.

    A literal ``+`` is protected before decoding because URI paths do not
    escape it.  Most paths have nothing to decode; as this is computed for
    every row, they are passed on as they are.
    """
    path = F.col(uri)
    return F.when(path.contains("%"), F.url_decode(F.regexp_replace(path, r"\+", "%2B"))).otherwise(path)


def source_file_path() -> "F.Column":
    """The path of the file a row was read from, decoded from its URI form."""
    return _decoded("_metadata.file_path")


def source_file_name() -> "F.Column":
    """The name, without its folder, of the file a row was read from."""
    return _decoded("_metadata.file_name")


def read_json_documents(spark: SparkSession, path: str, schema: T.StructType, array_files: bool = True,
                        with_file_path: str | None = None) -> DataFrame:
    """Read JSON files with a declared schema; one row per element or line.

    ``array_files`` reads each file as one document holding an array (such a
    file cannot be split, so parallelism comes from the number of files);
    otherwise the files are JSON Lines and split freely.  A field whose JSON
    type does not match the schema reads as null, the rest of the record is
    kept.  ``with_file_path`` adds the source file's path as a column.
    """
    reader = spark.read.schema(schema).option("mode", "PERMISSIVE")
    if array_files:
        reader = reader.option("multiLine", "true")
    df = reader.json(path)
    if with_file_path:
        df = df.withColumn(with_file_path, source_file_path())
    return df


def read_json_lenient(spark: SparkSession, path: str, schema: T.StructType, array_files: bool = True) -> DataFrame:
    """As :func:`read_json_documents`, but a missing path or a malformed file gives no rows.

    Malformed files (for example a truncated array) are dropped whole rather
    than read as one all-null record that would inflate counts.  Declare
    fields whose JSON type varies as strings so that a single odd value does
    not make a whole file count as malformed.
    """
    if not fs.glob(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).option("mode", "DROPMALFORMED")
    if array_files:
        reader = reader.option("multiLine", "true")
    return reader.json(path)


def read_csv(spark: SparkSession, uri: str | list[str], schema: T.StructType | str | None = None, multi_line: bool = True,
             **options: str) -> DataFrame:
    """Read header CSV written in the spreadsheet dialect.

    With a schema the columns are typed as declared, otherwise all are text
    (see :func:`cast_detected`).  A byte-order mark before the first header is
    removed, a bare empty field is null and a quoted empty field is "".  Fields
    may hold line breaks; if none does, ``multi_line=False`` lets Spark split
    large files.
    """
    reader = spark.read.options(**{**CSV_READ_OPTIONS, "multiLine": str(multi_line).lower(), **options})
    if schema is not None:
        reader = reader.schema(schema)
    folder, _, name = uri.rpartition("/") if isinstance(uri, str) else ("", "", "")
    if set("*?[{") & set(name) and folder and not set("*?[{") & set(folder):
        # one listing of the folder instead of one for each file that matches
        reader, uri = reader.option("pathGlobFilter", name), folder
    df = reader.csv(uri)
    first = df.columns[0] if df.columns else None
    if first and first.startswith("\ufeff"):
        df = df.withColumnRenamed(first, first.lstrip("\ufeff"))
    return df


# The first type whose form all values of a column have is the column's type.  A
# whole number has no leading zeros, so that codes such as 007 stay text.
_TYPE_FORMS = {
    "bigint": r"^(0|-?[1-9]\d{0,17})$",
    "double": r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$",
    "boolean": r"^([Tt]rue|[Ff]alse|TRUE|FALSE)$",
    "date": r"^\d{4}-\d{2}-\d{2}$",
    "timestamp_ntz": r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$",
}


def detect_types(df: DataFrame, columns: Sequence[str] | None = None) -> dict[str, str | None]:
    """The type that fits all values of each text column, found in one aggregation over all rows.

    A column without values has None.
    """
    columns = list(df.columns if columns is None else columns)
    if not columns:
        return {}
    fits = [F.bool_and(F.when(quoted(c).isNotNull(), quoted(c).rlike(form) & quoted(c).try_cast(kind).isNotNull())).alias(f"{i}_{kind}")
            for i, c in enumerate(columns) for kind, form in _TYPE_FORMS.items()]
    row = df.agg(*fits, *[F.count(quoted(c)).alias(f"{i}_values") for i, c in enumerate(columns)]).first()
    return {c: next((kind for kind in _TYPE_FORMS if row[f"{i}_{kind}"]), "string") if row[f"{i}_values"] else None for i, c in enumerate(columns)}


def cast_detected(df: DataFrame, text: Sequence[str] = (), without_values: Mapping[str, str] | None = None) -> DataFrame:
    """Text columns as the types detected in them.

    Those in ``text`` stay text whatever they hold; one without any value gets
    its type from ``without_values``, or stays text.
    """
    found = detect_types(df, [c for c in df.columns if c not in text])
    kinds = {c: kind or (without_values or {}).get(c, "string") for c, kind in found.items()}
    return df.select(*[quoted(c).cast(kinds.get(c, "string")).alias(c) for c in df.columns])


def load_seed_tables(spark: SparkSession, seeds: Mapping[str, tuple[str, T.StructType | str]]) -> dict[str, DataFrame]:
    """Load each seed CSV with its declared schema and register it under its name."""
    tables = {}
    for name, (uri, schema) in seeds.items():
        df = read_csv(spark, uri, schema=schema)
        df.createOrReplaceTempView(name)
        tables[name] = df
    return tables
