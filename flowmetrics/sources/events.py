"""Landed JSON event files: purchases and trips.

A landed file normally holds one JSON object on one line, but may hold several
lines, be empty, or be cut off mid-object. Each non-empty line is one record.
A field takes its declared type only from a matching JSON value (otherwise it
is null and the other fields are unaffected), a line that is not a complete
JSON object gives a record of nulls, and the event time is parsed strictly as
UTC (:func:`~flowmetrics.functions.event_time`). Unknown fields are dropped.

The same line parser serves the batch path (a table of landed files, or a
landing folder read as text) and the streaming ingest, so the stream's sink
equals the batch parse of the same files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmetrics.functions import event_time
from flowmetrics.schemas import PURCHASE_JSON_SCHEMA, TRIP_JSON_SCHEMA

# Line terminators recognised by Hadoop's line reader: \r\n, \r and \n.
_LINE_BREAK = r"\r\n|\r|\n"


def _non_empty_lines(body: Column) -> Column:
    return F.filter(F.split(body, _LINE_BREAK), lambda line: F.length(line) > 0)


def landed_file_lines(files: DataFrame, body_col: str = "body") -> DataFrame:
    """One row per non-empty line of each landed file body, in column ``value``.

    Zero-byte bodies give no rows; repeated (redelivered) bodies give their
    lines once per delivery.
    """
    return files.select(F.explode(_non_empty_lines(F.col(body_col))).alias("value"))


def with_event_time(df: DataFrame, col: str = "timestamp") -> DataFrame:
    """Replace the text column ``col`` by its strictly parsed UTC timestamp (null if unreadable)."""
    return df.withColumn(col, event_time(F.col(col)))


def _parse_schema(json_schema: T.StructType) -> T.StructType:
    """The declared schema with text fields read as VARIANT.

    Spark's JSON reader would turn a number or an object in a text field into
    its JSON text; reading the field as a variant keeps the JSON type, so
    only a JSON string becomes text.
    """
    return T.StructType(
        [
            T.StructField(f.name, T.VariantType()) if isinstance(f.dataType, T.StringType) else f
            for f in json_schema.fields
        ]
    )


# A number is written as JSON writes it: no "NaN", no "Infinity", no single quotes.
_STRICT = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def _whole_object(line: Column, dtype: T.DataType) -> Column:
    """``(line, end)``, where ``end`` is 1 only if the text is one complete JSON object and nothing else.

    Spark's reader stops after the first value and ignores what follows. Within a
    larger object, any text after the record spoils the whole, except further
    fields. Those can only follow where a brace closes before the end of the text, and such
    a text must also be the only element of an array.
    """
    around = T.StructType([T.StructField("line", dtype), T.StructField("end", T.IntegerType())])
    closes_last = F.instr(line, "}") >= F.length(F.rtrim(line))
    alone = closes_last | (F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1)
    return F.when(alone, F.from_json(F.concat(F.lit('{"line":'), line, F.lit(',"end":1}')), around, _STRICT))


def _records(lines: Column, json_schema: T.StructType) -> Column:
    """An array of typed records from an array of lines, each step computed once per record."""

    def parse(line: Column) -> Column:
        return _whole_object(line, _parse_schema(json_schema))

    def unwrapped(parsed: Column) -> Column:
        return F.when(parsed["end"] == 1, parsed["line"])

    def as_text(record: Column) -> Column:
        return F.struct(*[_text_or_value(record[f.name], f.dataType).alias(f.name) for f in json_schema.fields])

    def with_time(record: Column) -> Column:
        return F.struct(
            *[(event_time(record[n]) if n == "timestamp" else record[n]).alias(n) for n in json_schema.fieldNames()]
        )

    return F.transform(F.transform(F.transform(F.transform(lines, parse), unwrapped), as_text), with_time)


def _text_or_value(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))
    if isinstance(dtype, T.DoubleType):
        # The reader turns the strings "NaN" and "Infinity" into numbers all the same.
        return F.when(F.abs(value) < float("inf"), value)
    return value


def _parse_lines(lines: DataFrame, json_schema: T.StructType, line_col: str) -> DataFrame:
    # Parsing inside a generator keeps each line parsed exactly once: a later
    # filter on a parsed field cannot be pushed below the generator, so the
    # optimizer never copies the JSON parse into the filter condition.
    return lines.filter(F.length(line_col) > 0).select(F.inline(_records(F.array(line_col), json_schema)))


def _parse_files(files: DataFrame, json_schema: T.StructType, body_col: str) -> DataFrame:
    return files.select(F.inline(_records(_non_empty_lines(F.col(body_col)), json_schema)))


def parse_purchase_lines(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Purchase records (user_id, product, price, city, timestamp) from JSON lines."""
    return _parse_lines(lines, PURCHASE_JSON_SCHEMA, line_col)


def parse_trip_lines(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Trip records (trip_id, vehicle_type, location, distance, fare, timestamp) from JSON lines."""
    return _parse_lines(lines, TRIP_JSON_SCHEMA, line_col)


def purchase_records_from_files(files: DataFrame, body_col: str = "body") -> DataFrame:
    """Purchase records from a table of landed files (one row per file)."""
    return _parse_files(files, PURCHASE_JSON_SCHEMA, body_col)


def trip_records_from_files(files: DataFrame, body_col: str = "body") -> DataFrame:
    """Trip records from a table of landed files (one row per file)."""
    return _parse_files(files, TRIP_JSON_SCHEMA, body_col)


def _unread_values(files: DataFrame, json_schema: T.StructType, body_col: str) -> DataFrame:
    numbered = files.select("file_name", F.posexplode(F.split(body_col, _LINE_BREAK)).alias("at", "line"))
    # Declared fields of a complete object, each with its value as text; null for any other line.
    as_map = _whole_object(F.col("line"), T.MapType(T.StringType(), T.StringType()))
    parsed = numbered.filter(F.length("line") > 0).select(
        "file_name",
        (F.col("at") + 1).alias("line_no"),
        "line",
        F.when(as_map["end"] == 1, as_map["line"]).alias("landed"),
        _records(F.array("line"), json_schema)[0].alias("record"),
    )

    def fault(reason: str, field: str | None) -> Column:
        return F.struct(F.lit(reason).alias("reason"), F.lit(field).cast("string").alias("field"))

    lost = [
        F.when(F.col("landed")[name].isNotNull() & F.col("record")[name].isNull(), fault("bad_field", name))
        for name in json_schema.fieldNames()
    ]
    faults = F.when(F.col("landed").isNull(), F.array(fault("bad_line", None))).otherwise(F.array_compact(F.array(*lost)))
    return parsed.select("file_name", "line_no", F.inline(faults), "line")


def unread_purchase_values(files: DataFrame, body_col: str = "body") -> DataFrame:
    """What the purchase parser could not read: ``(file_name, line_no, reason, field, line)``.

    ``bad_line`` is a line that is no complete JSON object. ``bad_field`` names a
    declared field whose JSON value became null. Missing fields, JSON nulls and
    undeclared fields are no faults. Empty lines count for ``line_no`` only.
    """
    return _unread_values(files, PURCHASE_JSON_SCHEMA, body_col)


def unread_trip_values(files: DataFrame, body_col: str = "body") -> DataFrame:
    """What the trip parser could not read, as :func:`unread_purchase_values` lists it."""
    return _unread_values(files, TRIP_JSON_SCHEMA, body_col)


def read_landing_lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines of all files under a landing folder, as a batch text scan.

    ``path`` may be a folder or a glob (e.g. ``landing/trips/*``). Feed the
    result to :func:`parse_purchase_lines` or :func:`parse_trip_lines`.
    """
    return spark.read.option("recursiveFileLookup", "true").text(path)
