"""Landing-area files as lines, and line-level parsing of CSV and JSON-lines drops.

A landing area holds files dropped by source systems.  ``read_landing`` turns
files into one row per line with the file's path, 1-based line number and
arrival time; the parsers then type each line with Spark built-ins, so a
malformed line is rejected on its own and never stops the load.

CSV drops have a header line, comma-separated fields and no quoting
convention: a double quote is an ordinary character.  A data line is accepted
when it has exactly as many fields as the schema and every number field is
empty, ``\\N`` or an optional minus sign and digits within 64-bit range.
Empty and ``\\N`` fields become NULL; text keeps its exact characters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.session import ensure_checkpoint_dir

LINE_COLUMNS = ["file_path", "line_number", "line", "landed_at"]
NULL_MARKER = "\\N"


def read_landing(spark: SparkSession, root: str, glob: str = "**",
                 whole_files: bool = False) -> DataFrame:
    """Read files under ``root`` into (file_path, line_number, line, landed_at).

    ``file_path`` is relative to ``root`` and ``landed_at`` is the file's
    modification time.  By default files are read in splits, so a large file
    is spread over many tasks: each line keeps its split and its position in
    the split, and a line's number adds the line counts of the file's earlier
    splits (one small row per split).  ``whole_files=True`` reads each file in
    one task instead, which suits many small drop files.
    """
    root = root.rstrip("/")
    reader = (spark.read.format("text").option("recursiveFileLookup", True).option("lineSep", "\n")
                   .option("pathGlobFilter", glob if glob != "**" else "*"))
    if whole_files:
        files = reader.option("wholetext", True).load(root).select(
            "value", F.col("_metadata.file_path").alias("_uri"),
            F.col("_metadata.file_modification_time").alias("landed_at"))
        return file_lines(files, root)
    ensure_checkpoint_dir(spark)
    tagged = (reader.load(root)
                    .select(F.regexp_replace("value", r"\r\z", "").alias("line"), F.col("_metadata.file_path").alias("_uri"),
                            F.col("_metadata.file_block_start").alias("_block"),
                            F.col("_metadata.file_modification_time").alias("landed_at"),
                            F.monotonically_increasing_id().alias("_mid"))
                    .checkpoint(eager=True))
    in_split = Window.partitionBy("_uri", "_block").orderBy("_mid")
    positioned = tagged.withColumn("_pos", F.row_number().over(in_split))
    earlier = Window.partitionBy("_uri").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_uri", "_block").agg(F.count(F.lit(1)).alias("_n"))
                     .select("_uri", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")))
    numbered = positioned.join(offsets, ["_uri", "_block"])
    return numbered.select(relative_path(F.col("_uri"), root).alias("file_path"),
                           (F.col("_offset") + F.col("_pos")).cast("long").alias("line_number"),
                           "line", F.col("landed_at").cast("timestamp_ntz").alias("landed_at"))


def relative_path(uri: Column, root: str) -> Column:
    """Path of a file below ``root``, whatever URI scheme the reader reports."""
    tail = root.split(":", 1)[-1].lstrip("/")
    uri = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(uri, "^.*?" + _escape(tail) + "/(.*)$", 1)


def _escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)


def split_lines(text: Column) -> Column:
    """A file's lines without their line ends (a line feed, with or without a carriage return)."""
    return F.split(F.regexp_replace(text, r"\r?\n\z|\r\z", ""), r"\r?\n", -1)


def file_lines(files: DataFrame, root: str) -> DataFrame:
    """Explode whole-file rows (value, _uri, landed_at) into numbered lines.

    A final line break ends the last line rather than starting an empty one.
    """
    exploded = files.select(relative_path(F.col("_uri"), root).alias("file_path"), "landed_at",
                            F.posexplode(split_lines(F.col("value"))).alias("_pos", "line"))
    return exploded.select("file_path", (F.col("_pos") + 1).cast("long").alias("line_number"),
                           "line", F.col("landed_at").cast("timestamp_ntz").alias("landed_at"))


def select_files(lines: DataFrame, prefix: str = "", suffix: str | None = None,
                 pattern: str | None = None) -> DataFrame:
    """Lines of files under ``prefix`` whose path ends with ``suffix`` and fully
    matches the regular expression ``pattern`` (both optional)."""
    cond = F.col("file_path").startswith(prefix)
    if suffix is not None:
        cond = cond & F.col("file_path").endswith(suffix)
    if pattern is not None:
        cond = cond & F.col("file_path").rlike(f"^(?:{pattern})$")
    return lines.where(cond)


def named_files(lines: DataFrame, names: DataFrame | Sequence[str]) -> DataFrame:
    """Lines of exactly the named files; names may be a list or a one-column DataFrame."""
    if not isinstance(names, DataFrame):
        names = lines.sparkSession.createDataFrame([(n,) for n in names], "file_path string")
    keys = names.select(F.col(names.columns[0]).alias("_name")).distinct()
    return lines.join(keys, F.col("file_path") == F.col("_name"), "left_semi")


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def _is_null_text(c: Column) -> Column:
    return (c == "") | (c == NULL_MARKER)


def _number_ok(c: Column) -> Column:
    return _is_null_text(c) | (c.rlike(r"^-?[0-9]+\z") & c.try_cast("long").isNotNull())


def _date_ok(c: Column) -> Column:
    return _is_null_text(c) | F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def _typed(c: Column, dtype: T.DataType) -> Column:
    value = F.when(~_is_null_text(c), c)
    if isinstance(dtype, T.LongType):
        return value.try_cast("long")
    if isinstance(dtype, T.DateType):
        return F.try_to_date(value, "yyyy-MM-dd")
    return value


def line_accepted(line: Column, schema: T.StructType) -> Column:
    """Whether a CSV data line parses into ``schema`` (usable inside array lambdas)."""
    fields = F.split(line, ",", -1)
    ok = F.size(fields) == len(schema.fields)
    for i, f in enumerate(schema.fields):
        if isinstance(f.dataType, T.LongType):
            ok = ok & _number_ok(_field(fields, i))
        elif isinstance(f.dataType, T.DateType):
            ok = ok & _date_ok(_field(fields, i))
    return F.coalesce(ok, F.lit(False))


def data_lines(lines: DataFrame, header: bool = True) -> DataFrame:
    """All lines but each file's header line."""
    return lines.where(F.col("line_number") > 1) if header else lines


def typed_fields(line: Column, schema: T.StructType) -> list[Column]:
    """The fields of an accepted CSV line, typed and named by ``schema``."""
    fields = F.split(line, ",", -1)
    return [_typed(_field(fields, i), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]


def parse_csv_lines(lines: DataFrame, schema: T.StructType, header: bool = True) -> DataFrame:
    """Accepted data lines typed by ``schema``, with source_file and line_number."""
    data = data_lines(lines, header).where(line_accepted(F.col("line"), schema))
    return data.select(*typed_fields(F.col("line"), schema),
                       F.col("file_path").alias("source_file"), "line_number")


def rejected_csv_lines(lines: DataFrame, schema: T.StructType, header: bool = True) -> DataFrame:
    """Data lines that do not parse, as (file_path, line_number, line)."""
    return (data_lines(lines, header).where(~line_accepted(F.col("line"), schema))
                                     .select("file_path", "line_number", "line"))


def json_parsed(line: Column, schema: T.StructType) -> Column:
    """The object's fields typed by ``schema``; a value of another type is NULL."""
    texts = F.from_json(line, T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]), {"allowSingleQuotes": "false"})
    return F.struct(*[texts.getField(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def json_line_ok(line: Column, schema: T.StructType) -> Column:
    """Whether the line is one complete JSON object and nothing else."""
    fields = T.StructType([T.StructField(name, T.StringType()) for name in [*schema.names, "_corrupt"]])
    parsed = F.from_json(line, fields, {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_corrupt"})
    alone = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    return F.coalesce(parsed.isNotNull() & parsed.getField("_corrupt").isNull() & alone & F.trim(line).startswith("{") & F.trim(line).endswith("}"), F.lit(False))


def parse_json_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Complete JSON objects typed by ``schema`` (missing fields are NULL), with
    source_file and line_number; other lines are skipped."""
    found = lines.where(json_line_ok(F.col("line"), schema)).select("file_path", "line_number", json_parsed(F.col("line"), schema).alias("_rec"))
    return found.select("_rec.*", F.col("file_path").alias("source_file"), "line_number")


def per_file_counts(lines: DataFrame, schema: T.StructType, header: bool = True) -> DataFrame:
    """Per file: data lines, accepted and rejected lines (accepted + rejected = data)."""
    return (data_lines(lines, header)
            .groupBy("file_path")
            .agg(F.count(F.lit(1)).alias("data_lines"),
                 F.count_if(line_accepted(F.col("line"), schema)).alias("accepted_lines"))
            .withColumn("rejected_lines", F.col("data_lines") - F.col("accepted_lines")))
