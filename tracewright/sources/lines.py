"""Parse raw landed CSV lines of the trace into typed rows, a quarantine and audits.

Lines arrive in shards that may be delivered more than once; a line is
identified by (shard, line_number) and its first delivery wins. Parsing is
done with Spark's own string and array functions, so it runs inside
whole-stage codegen on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.functions.columns import parse_boolean, parse_double, parse_long
from tracewright.schemas import FIELDS, REQUIRED

# Sources whose lines become typed tables; the order is that of the catalog.
LINE_SOURCES = ["job_events", "task_events", "machine_events", "task_usage"]

# Mandatory fields per source, for the quarantine and the audit. Landed
# machine event lines need only time, machine_id and event_type.
LINE_REQUIRED = {source: REQUIRED[source] for source in LINE_SOURCES}


def distinct_lines(trace_lines: DataFrame) -> DataFrame:
    """One row per line (shard, line_number): its first landing time, text and delivery count.

    Redeliveries collapse in a map-side partial aggregate before the shuffle,
    so a shard delivered many times costs one row per line after the combine.
    """
    return trace_lines.groupBy("source", "shard", "line_number").agg(
        F.min("landed_at").alias("landed_at"),
        F.min_by("line", F.struct("landed_at", "line")).alias("line"),
        F.count(F.lit(1)).alias("n_deliveries"),
    )


def split_trimmed(line: Column) -> Column:
    """Fields of a line: one trailing carriage return dropped, split at every comma, spaces trimmed,
    empty text and NA turned into NULL."""
    raw = F.split(F.regexp_replace(line, r"\r\z", ""), ",", -1)
    trimmed = F.transform(raw, lambda x: F.trim(x))
    return F.transform(trimmed, lambda x: F.when((x == "") | (x == "NA"), F.lit(None)).otherwise(x))


def split_positional(line: Column) -> Column:
    """Fields of a line split as a plain positional splitter does: no quoting, no trimming,
    trailing empty fields dropped, and an empty line giving no fields."""
    body = F.regexp_replace(F.regexp_replace(line, r"\r\z", ""), r",+\z", "")
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, ",", -1))


def read_text_fields(spark: SparkSession, path: str) -> DataFrame:
    """Read text files (a path or glob; gzip by suffix) as lines split positionally into ``fields``."""
    return spark.read.text(path).select(F.col("value").alias("line"), split_positional(F.col("value")).alias("fields"))


def _typed(text: Column, kind: str) -> Column:
    if kind == "int":
        return parse_long(text)
    if kind == "float":
        return parse_double(text)
    if kind == "bool":
        return parse_boolean(text)
    return text


def _any(flags: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, flags) if flags else F.lit(False)


def checked_fields(source: str) -> tuple[list[Column], Column, Column]:
    """For lines of ``source`` with a ``fields`` column: typed values, a missing-mandatory flag and a
    bad-type flag, each assuming the line has the right number of fields."""
    spec = FIELDS[source]
    required = set(LINE_REQUIRED[source])
    values, missing, bad = [], [], []
    for i, (name, kind) in enumerate(spec):
        text = F.get(F.col("fields"), i)
        value = _typed(text, kind)
        values.append(value.alias(name))
        if name in required:
            missing.append(text.isNull())
        bad.append(text.isNotNull() & value.isNull())
    return values, _any(missing), _any(bad)


def _reason(source: str) -> Column:
    _, missing, bad = checked_fields(source)
    return (
        F.when(F.size("fields") != F.lit(len(FIELDS[source])), F.lit("field_count"))
        .when(missing, F.lit("mandatory"))
        .when(bad, F.lit("type"))
    )


def classified_lines(trace_lines: DataFrame) -> DataFrame:
    """Distinct lines with their trimmed fields and the first reason each fails, NULL when well-formed.

    The lines are read and de-duplicated once; each source's rules apply to its own rows.
    """
    lines = distinct_lines(trace_lines).withColumn("fields", split_trimmed(F.col("line")))
    reason = F.lit("source")
    for source in LINE_SOURCES:
        reason = F.when(F.col("source") == source, _reason(source)).otherwise(reason)
    return lines.withColumn("reason", reason)


def parse_lines(trace_lines: DataFrame, source: str) -> DataFrame:
    """Typed rows of the well-formed lines of one source, keyed by (shard, line_number)."""
    if source not in LINE_SOURCES:
        raise KeyError(f"no line parser for source {source!r}")
    lines = distinct_lines(trace_lines.where(F.col("source") == source)).withColumn(
        "fields", split_trimmed(F.col("line"))
    )
    values, missing, bad = checked_fields(source)
    ok = (F.size("fields") == F.lit(len(FIELDS[source]))) & ~missing & ~bad
    return lines.where(ok).select("shard", "line_number", "landed_at", *values)


def quarantine_lines(trace_lines: DataFrame) -> DataFrame:
    """Every distinct landed line that fails its source's rules, with the first reason."""
    return classified_lines(trace_lines).where(F.col("reason").isNotNull()).select(
        "source", "shard", "line_number", "line", "reason"
    )


def parse_machine_event_lines(trace_lines: DataFrame, min_fields: int = 5) -> DataFrame:
    """Positional split of machine event lines, flagging lines too short to hold the CPU field."""
    lines = distinct_lines(trace_lines.where(F.col("source") == "machine_events"))
    fields = split_positional(F.col("line"))
    with_fields = lines.select("shard", "line_number", fields.alias("fields"))
    cpus = F.get(F.col("fields"), 4)
    return with_fields.select(
        "shard",
        "line_number",
        "fields",
        F.get(F.col("fields"), 1).alias("machine_id"),
        F.when(cpus != "", cpus).alias("cpus"),
        (F.size("fields") < F.lit(min_fields)).alias("is_short"),
    )


def line_tallies(trace_lines: DataFrame) -> DataFrame:
    """Per source: distinct lines, well-formed, quarantined, and deliveries beyond the first."""
    c = classified_lines(trace_lines)
    return c.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("reason").isNull()).alias("n_valid"),
        F.count_if(F.col("reason").isNotNull()).alias("n_quarantined"),
        F.sum(F.col("n_deliveries") - 1).cast("bigint").alias("n_redelivered"),
    )


def audit_required_fields(trace_lines: DataFrame) -> DataFrame:
    """Per source and mandatory column: lines where it is absent, empty, NA or not a 64-bit integer.

    Each line is expanded to its source's mandatory positions, flagged and
    summed; every (source, column) appears, with 0 when nothing is missing.
    """
    lines = distinct_lines(trace_lines).withColumn("fields", split_trimmed(F.col("line")))
    checks = F.lit(None).cast("array<struct<column_name:string,pos:int>>")
    for source in reversed(LINE_SOURCES):
        positions = [
            F.struct(F.lit(name).alias("column_name"), F.lit(i).alias("pos"))
            for i, (name, _) in enumerate(FIELDS[source])
            if name in LINE_REQUIRED[source]
        ]
        checks = F.when(F.col("source") == source, F.array(*positions)).otherwise(checks)
    exploded = lines.select("source", "fields", F.explode(checks).alias("c"))
    text = F.get(F.col("fields"), F.col("c.pos"))
    missing = parse_long(text).isNull()
    counts = exploded.groupBy("source", F.col("c.column_name").alias("column_name")).agg(
        F.count_if(missing).alias("n_missing")
    )
    pairs = [
        F.struct(F.lit(s).alias("source"), F.lit(name).alias("column_name"))
        for s in LINE_SOURCES
        for name, _ in FIELDS[s]
        if name in LINE_REQUIRED[s]
    ]
    spine = trace_lines.sparkSession.range(1).select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
    return (
        F.broadcast(spine)
        .join(counts, ["source", "column_name"], "left")
        .select("source", "column_name", F.coalesce("n_missing", F.lit(0)).cast("bigint").alias("n_missing"))
    )


def merge_landed_task_events(task_events: DataFrame, trace_lines: DataFrame) -> DataFrame:
    """The task event table with the well-formed landed task event lines merged in, no row twice.

    Merging is a distinct union, so repeating a merge changes nothing and the
    order in which lines landed does not matter.
    """
    columns = [name for name, _ in FIELDS["task_events"]]
    landed = parse_lines(trace_lines, "task_events").select(*columns)
    return task_events.select(*columns).unionByName(landed).distinct()


# DuckDB statements of the same rules, used to check the Spark parsers.
_SQL_INT = "regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS BIGINT) IS NOT NULL"
_SQL_DEC = (
    "regexp_full_match({x}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "AND TRY_CAST({x} AS DOUBLE) IS NOT NULL"
)
_SQL_BOOL = "lower({x}) IN ('0', '1', 'true', 'false')"

_DISTINCT_LINES_SQL = """
SELECT source, shard, line_number, min(landed_at) AS landed_at, arg_min(line, (landed_at, line)) AS line,
       count(*) AS n_deliveries,
       list_transform(string_split(regexp_replace(arg_min(line, (landed_at, line)), '\\r$', ''), ','),
                      lambda x: CASE WHEN trim(x) IN ('', 'NA') THEN NULL ELSE trim(x) END) AS fields
FROM trace_lines GROUP BY source, shard, line_number
"""


def _sql_value(kind: str, x: str) -> str:
    if kind == "int":
        return f"CASE WHEN {_SQL_INT.format(x=x)} THEN TRY_CAST({x} AS BIGINT) END"
    if kind == "float":
        return f"CASE WHEN {_SQL_DEC.format(x=x)} THEN TRY_CAST({x} AS DOUBLE) END"
    if kind == "bool":
        return f"CASE WHEN lower({x}) IN ('1', 'true') THEN true WHEN lower({x}) IN ('0', 'false') THEN false END"
    return x


def _sql_ok(kind: str, x: str) -> str:
    check = {"int": _SQL_INT, "float": _SQL_DEC, "bool": _SQL_BOOL}.get(kind)
    return "true" if check is None else f"({x} IS NULL OR ({check.format(x=x)}))"


def _sql_reason(source: str) -> str:
    spec = FIELDS[source]
    required = set(LINE_REQUIRED[source])
    missing = " OR ".join(f"fields[{i + 1}] IS NULL" for i, (n, _) in enumerate(spec) if n in required)
    bad = " OR ".join(f"NOT {_sql_ok(k, f'fields[{i + 1}]')}" for i, (_, k) in enumerate(spec))
    return (
        f"CASE WHEN len(fields) <> {len(spec)} THEN 'field_count' WHEN {missing} THEN 'mandatory' "
        f"WHEN {bad} THEN 'type' END"
    )


def parse_lines_sql(source: str) -> str:
    values = ", ".join(
        f"{_sql_value(kind, f'fields[{i + 1}]')} AS {name}" for i, (name, kind) in enumerate(FIELDS[source])
    )
    return f"""
SELECT shard, line_number, landed_at, {values}
FROM ({_DISTINCT_LINES_SQL}) WHERE source = '{source}' AND ({_sql_reason(source)}) IS NULL
"""


PARSE_TASK_EVENT_LINES_SQL = parse_lines_sql("task_events")
PARSE_JOB_EVENT_LINES_SQL = parse_lines_sql("job_events")
PARSE_TASK_USAGE_LINES_SQL = parse_lines_sql("task_usage")

_CLASSIFIED_SQL = f"""
SELECT *, CASE {' '.join(f"WHEN source = '{s}' THEN {_sql_reason(s)}" for s in LINE_SOURCES)} ELSE 'source' END AS reason
FROM ({_DISTINCT_LINES_SQL})
"""

QUARANTINE_TRACE_LINES_SQL = f"""
SELECT source, shard, line_number, line, reason FROM ({_CLASSIFIED_SQL}) WHERE reason IS NOT NULL
"""

LINE_TALLIES_SQL = f"""
SELECT source, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_valid,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_quarantined, sum(n_deliveries - 1)::BIGINT AS n_redelivered
FROM ({_CLASSIFIED_SQL}) GROUP BY source
"""

_AUDIT_SPINE = " UNION ALL ".join(
    f"SELECT '{s}' AS source, '{name}' AS column_name, {i + 1} AS pos"
    for s in LINE_SOURCES
    for i, (name, _) in enumerate(FIELDS[s])
    if name in LINE_REQUIRED[s]
)

AUDIT_REQUIRED_FIELDS_SQL = f"""
WITH spine AS ({_AUDIT_SPINE}), l AS ({_DISTINCT_LINES_SQL})
SELECT spine.source, spine.column_name,
       count(l.source) FILTER (WHERE NOT coalesce({_SQL_INT.format(x='l.fields[spine.pos]')}, false)) AS n_missing
FROM spine LEFT JOIN l ON l.source = spine.source GROUP BY spine.source, spine.column_name
"""

PARSE_MACHINE_EVENT_LINES_SQL = """
WITH d AS (SELECT shard, line_number, arg_min(line, (landed_at, line)) AS line FROM trace_lines
           WHERE source = 'machine_events' GROUP BY shard, line_number),
f AS (SELECT shard, line_number,
             CASE WHEN regexp_replace(regexp_replace(line, '\\r$', ''), ',+$', '') = '' THEN []::VARCHAR[]
                  ELSE string_split(regexp_replace(regexp_replace(line, '\\r$', ''), ',+$', ''), ',') END AS fields
      FROM d)
SELECT shard, line_number, fields, fields[2] AS machine_id, nullif(fields[5], '') AS cpus, len(fields) < 5 AS is_short
FROM f
"""

MERGE_LANDED_TASK_EVENTS_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT {', '.join(n for n, _ in FIELDS['task_events'])} FROM task_events
  UNION ALL
  SELECT {', '.join(n for n, _ in FIELDS['task_events'])} FROM ({PARSE_TASK_EVENT_LINES_SQL}))
"""
