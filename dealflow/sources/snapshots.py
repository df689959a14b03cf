"""Report snapshots: a stored copy of a report that readers serve without recomputing.

A snapshot is one JSON array of records with lower-case keys, in report
order, nulls written as ``null`` and money written as exact decimals. Each
record is a line of its own, so the array is sorted, written and read in
parallel, whatever its size: its text runs through the part files in the order
of their names.

Reading is strict: a fixed schema, a failure on missing, truncated or
unparsable records, and a failure on any record key that is not exactly a
schema field (``REGION`` is an error, not a null ``region``). The array must
open and close, and a published one hold as many records as were written, so a
snapshot that lost lines or whole files fails instead of returning fewer rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealflow.schemas import REPORTS, as_floating

JSON_OPTIONS = {"ignoreNullFields": "false"}


def report_order(total: str, keys: list[str]) -> list[Column]:
    """Largest total first, null totals last, then keys ascending."""
    return [F.desc_nulls_last(total)] + [F.asc_nulls_first(k) for k in keys]


def json_lines(df: DataFrame, keys: list[str], total: str = "total_amount") -> DataFrame:
    """The report as the lines of one JSON array, in report order."""
    place = F.struct(F.col(total).isNull(), -F.col(total),
                     *[F.struct(F.col(k).isNotNull(), F.col(k)) for k in keys])
    records = df.select(place.alias("place"), F.to_json(F.struct(*df.columns), JSON_OPTIONS).alias("record"))
    ends = records.agg(F.min_by("record", "place").alias("first"), F.max_by("record", "place").alias("last")).first()
    if ends["first"] is None:
        return records.agg(F.lit("[]").alias("value"))
    opening = F.when(F.col("record") == ends["first"], "[").otherwise(",")
    closing = F.when(F.col("record") == ends["last"], "]").otherwise("")
    return records.orderBy("place").select(F.concat(opening, "record", closing).alias("value"))


def from_json_records(text: DataFrame, schema: T.StructType, column: str = "value") -> DataFrame:
    """Decode JSON-array text rows into typed records, failing on any bad input."""
    allowed = F.array(*[F.lit(f.name) for f in schema.fields])
    records = F.from_json(F.col(column), T.ArrayType(schema), {"mode": "FAILFAST"})
    as_maps = F.from_json(F.col(column), T.ArrayType(T.MapType(T.StringType(), T.StringType())),
                          {"mode": "FAILFAST"})
    unknown_key = F.exists(as_maps, lambda m: F.exists(F.map_keys(m), lambda k: ~F.array_contains(allowed, k)))
    checked = (
        F.when(records.isNull(), F.raise_error(F.lit("snapshot is empty or not a JSON array")))
        .when(unknown_key, F.raise_error(F.lit("snapshot record has a field that is not in the report schema")))
        .otherwise(records)
    )
    return text.select(F.inline(checked))


def write_snapshot(df: DataFrame, path: str, keys: list[str], *, total: str = "total_amount") -> None:
    """Replace the snapshot at ``path`` with the report ``df``, whose ``keys`` tell its records apart."""
    json_lines(df, keys, total).write.mode("overwrite").text(path)


def _whole(records: int | None) -> Column:
    """A condition on one row of counts over the lines: raises unless they make one whole array, and is never true."""
    whole = (F.col("opened") == 1) & (F.col("closed") == 1) & (F.lit(records is None) | (F.col("held") == F.lit(records)))
    return F.when(whole, F.lit(False)).otherwise(F.raise_error(F.lit("snapshot is truncated or incomplete")).cast("boolean"))


def read_snapshot(spark: SparkSession, path: str, report: str, *, exact: bool = False, records: int | None = None,
                  ordered: bool = True) -> DataFrame:
    """The records of a stored report, in report order unless ``ordered`` is off.

    Money and averages come back as doubles (the nearest double to the
    stored decimal), or as the exact decimals with ``exact=True``. ``records``
    is how many there must be, where that is known.
    """
    schema = REPORTS[report] if exact else as_floating(REPORTS[report])
    text = spark.read.text(path)
    line = F.concat(F.lit("["), F.regexp_replace("value", r"^[\[,]|\]$", ""), F.lit("]"))
    rows = from_json_records(text.select(line.alias("value")), schema)
    lines = text.agg(F.count_if(F.col("value").startswith("[")).alias("opened"), F.count_if(F.col("value").endswith("]")).alias("closed"),
                     F.count_if(~F.col("value").isin("[]", "")).alias("held"))
    # The counts are a row of the same query that always drops out, so the check costs no job of its own.
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    rows = rows.unionByName(lines.where(_whole(records)).select(*nothing))
    return rows.orderBy(*report_order("total_amount", [schema.fields[0].name])) if ordered else rows


# ---- publishing a consistent set of snapshots ------------------------------------

PUBLISH_LOG = "_published"
VERSIONS = "versions"


PUBLISH_LOG_SCHEMA = "version string, seq bigint, records map<string,bigint>, published_at timestamp"


def _published_log(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(PUBLISH_LOG_SCHEMA).parquet(f"{root.rstrip('/')}/{PUBLISH_LOG}")


def latest_publication(spark: SparkSession, root: str) -> tuple[str, dict[str, int]]:
    """Folder of the latest published set of snapshots below ``root``, and how many records each holds; fails if there is none."""
    latest = _published_log(spark, root).agg(F.max_by(F.struct("version", "records"), F.struct("seq", "published_at"))).first()[0]
    if latest is None:
        raise FileNotFoundError(f"no snapshots have been published below {root}")
    return f"{root.rstrip('/')}/{VERSIONS}/{latest['version']}", latest["records"]


def published_version(spark: SparkSession, root: str) -> str:
    """Folder of the latest published set of snapshots below ``root``."""
    return latest_publication(spark, root)[0]


def read_published(spark: SparkSession, root: str, name: str, report: str, *, exact: bool = False, ordered: bool = True) -> DataFrame:
    """The records of the currently published snapshot ``name`` (a region or product report)."""
    folder, records = latest_publication(spark, root)
    return read_snapshot(spark, f"{folder}/{name}", report, exact=exact, records=records[name], ordered=ordered)


def publish_snapshots(reports: dict, root: str) -> dict[str, int]:
    """Write a set of reports as snapshots and make them current together.

    ``reports`` maps a snapshot name to ``(df, keys, expected_records)``.
    All snapshots are written below a new version folder and read back;
    only then is one record appended to the publish log, which is what
    readers follow. A run that stops before that record changes nothing
    that readers see, so the published snapshots always come from one run.
    One publisher at a time is assumed.
    """
    import uuid

    spark = next(iter(reports.values()))[0].sparkSession
    root = root.rstrip("/")
    version = f"v-{uuid.uuid4().hex}"
    counts = {}
    for name, (df, keys, expected) in reports.items():
        path = f"{root}/{VERSIONS}/{version}/{name}"
        write_snapshot(df, path, keys)
        counts[name] = read_snapshot(spark, path, _report_of(name), exact=True, ordered=False).count()
        if expected is not None and counts[name] != expected:
            raise RuntimeError(f"snapshot {name} holds {counts[name]} records, {expected} were written")
    try:
        previous = _published_log(spark, root).agg(F.max("seq")).first()[0] or 0
    except AnalysisException:
        previous = 0  # nothing published yet
    (spark.createDataFrame([(version, previous + 1, counts)], "version string, seq bigint, records map<string,bigint>")
     .withColumn("published_at", F.current_timestamp())
     .write.mode("append").parquet(f"{root}/{PUBLISH_LOG}"))
    return counts


def _report_of(name: str) -> str:
    return "region" if "region" in name else "product"
