"""Readers for cleaned tables, raw extracts and mapping files.

Every reader declares its schema.  Parquet readers check the file's own
schema against the declaration first (a footer read, no data scan), because a
declared schema alone would turn a missing column into silent nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sectorflow.sources import schemas
from sectorflow.sources.records import csv_records

INTERMEDIATE = "Intermediate"
# Stands for null while CSV is parsed; no text holds it, so that empty text is not taken for null.
NO_VALUE = "\u0000"
# CSV files with line breaks in fields are read whole, each by one task, up to this size.
WHOLE_FILE_BYTES = 128 * 2**20


class SchemaMismatch(ValueError):
    """A file lacks a declared column or stores it with another type."""


def check_columns(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column exists with its type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {have[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema, failing on a missing or retyped column.

    The file's own schema (from the footers) is checked against the
    declaration; only the declared columns are returned, in declared order,
    so Catalyst prunes every other column at the scan.  A table partitioned
    into folders is read by :func:`read_partitioned`.
    """
    df = spark.read.parquet(path)
    check_columns(df.schema, schema, path)
    return df.select(*schema.fieldNames())


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned Parquet table with its declared schema.

    Partition values live in folder names, where their type is not stored, so
    the declared schema decides it (``year`` stays ``bigint``).
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def table_path(root: str, name: str) -> str:
    """Location of input table ``name`` inside a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` of a tables folder with its declared schema."""
    return read_parquet(spark, table_path(root, name), schemas.INPUTS[name])


def load_trade(spark: SparkSession, path: str) -> DataFrame:
    """Cleaned trade with the declared schema; codes keep their leading zeros."""
    return read_parquet(spark, path, schemas.TRADE)


def load_tariffs(spark: SparkSession, path: str) -> DataFrame:
    """A tariff schedule with all of the file's own columns.

    Extra or missing columns are kept visible on purpose: schedule
    validation reports them.
    """
    return spark.read.parquet(path)


def load_concordance(spark: SparkSession, path: str) -> DataFrame:
    """The HS6-to-CPC correspondence, codes as text, repeated pairs kept."""
    return read_parquet(spark, path, schemas.CONCORDANCE)


def read_sector_map_json(spark: SparkSession, path: str, map_id: str) -> DataFrame:
    """Read a ``{sector: [prefix, ...]}`` JSON mapping file as sector-map rows.

    The result has the shape of the ``sector_maps`` table, with
    ``sector_pos`` the position of the sector in the file.
    """
    text = spark.read.text(path, wholetext=True)
    parsed = F.from_json("value", T.MapType(T.StringType(), T.ArrayType(T.StringType())))
    return text.select(F.posexplode(F.map_entries(parsed)).alias("sector_pos", "e")).select(
        F.lit(map_id).alias("map_id"),
        F.col("sector_pos").cast("int"),
        F.col("e.key").alias("sam"),
        F.col("e.value").alias("cpc_prefixes"),
    )


def sector_map_from_dict(spark: SparkSession, mapping: dict[str, list[str]], map_id: str
                         ) -> DataFrame:
    """Sector-map rows from an in-memory ``{sector: [prefix, ...]}`` mapping, in its order."""
    rows = [(map_id, pos, sam, list(prefixes)) for pos, (sam, prefixes) in enumerate(mapping.items())]
    return spark.createDataFrame(rows, schemas.SECTOR_MAPS)


def flatten_sector_map(sector_maps: DataFrame) -> DataFrame:
    """One row per listed prefix: ``map_id, ordinal, cpc_prefix, sam, sector_pos``.

    ``ordinal`` is the position of the entry in the whole mapping file: by
    sector position, then position inside the sector's list, counted from 0
    across sectors.  Sectors with empty lists give no rows; a prefix listed
    twice gives two rows; the empty prefix is kept.  The running offset is a
    window per mapping, whose size is the number of sectors.
    """
    before = Window.partitionBy("map_id").orderBy("sector_pos").rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_offset = sector_maps.withColumn(
        "_offset", F.coalesce(F.sum(F.size("cpc_prefixes")).over(before), F.lit(0))
    )
    return with_offset.select(
        "map_id",
        "sam",
        "sector_pos",
        "_offset",
        F.posexplode("cpc_prefixes").alias("_pos", "cpc_prefix"),
    ).select(
        "map_id",
        (F.col("_offset") + F.col("_pos")).cast("bigint").alias("ordinal"),
        "cpc_prefix",
        "sam",
        "sector_pos",
    )


def load_code_set(end_use_lists: DataFrame, category: str = INTERMEDIATE) -> DataFrame:
    """Distinct codes listed under ``category`` (one column ``hs6``); none if absent."""
    return (
        end_use_lists.where(F.col("category") == category)
        .select(F.explode("hs6_codes").alias("hs6"))
        .distinct()
    )


CODE_LISTS_TYPE = T.MapType(T.StringType(), T.ArrayType(T.StringType()))


def read_code_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``{category: [code, ...]}`` JSON object back as ``category, hs6_codes`` rows."""
    text = spark.read.text(path, wholetext=True)
    return text.select(F.explode(F.from_json("value", CODE_LISTS_TYPE))).select(
        F.col("key").alias("category"), F.col("value").alias("hs6_codes")
    )


def read_raw_csv(spark: SparkSession, path: str, columns: list[str] | None = None,
                 multi_line: bool = False, malformed: str | None = None) -> DataFrame:
    """Read a raw CSV extract with a header, every column as text.

    Nothing is inferred: codes such as ``0101.30`` stay text, and no value is
    trimmed, so names keep their surrounding spaces.  Empty fields read as
    null, quoted empty ones as empty text.  With ``columns`` given, the header
    must hold them and only they are kept.  ``multi_line`` says that fields may
    hold line breaks.  Large files are read by several tasks.

    A record with more or fewer fields than the header fails the job.  With
    ``malformed``, a column of that name holds the whole text of such a record
    instead, and null for sound ones.
    """
    options = {
        "header": "true",
        "inferSchema": "false",
        "mode": "PERMISSIVE" if malformed else "FAILFAST",
        "multiLine": str(multi_line).lower(),
        "escape": '"',
        "nullValue": NO_VALUE,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
    }
    if malformed:
        options["columnNameOfCorruptRecord"] = malformed
    df = spark.read.options(**options).csv(path)
    missing = [c for c in columns or [] if c not in df.columns]
    if missing:
        raise SchemaMismatch(f"{path}: missing column(s) {', '.join(missing)}")
    names = [*df.columns, *([malformed] if malformed else [])]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in names])
    if multi_line and _largest_file(spark, path) > WHOLE_FILE_BYTES:
        fields = F.from_csv("value", schema.toDDL(), {**options, "lineSep": "\n"})
        df = csv_records(spark, path).select(fields.alias("record")).select("record.*")
    elif malformed:
        df = spark.read.options(**options).schema(schema).csv(path)
    kept = [*(columns or df.columns), *([malformed] if malformed and columns else [])]
    return df.select(*[F.col(f"`{c}`") for c in kept])


def _largest_file(spark: SparkSession, path: str) -> int:
    """Bytes of the largest file in ``path``; no file is opened."""
    return spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0] or 0
