"""Machine attributes and task placement constraints: current attributes, constraint use, eligibility."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracewright.functions.columns import integer_key
from tracewright.plans.machines import MACHINE_STATE_CURRENT_SQL, machine_state_current
from tracewright.plans.lifecycle import TASK_RESUBMISSION_CHAINS_SQL, task_resubmission_chains
from tracewright.schemas import TASK_KEY
from tracewright.sources.versioned import merge_into

# Comparison operator codes of a placement constraint.
EQUAL, NOT_EQUAL, LESS_THAN, GREATER_THAN = 0, 1, 2, 3


# Order of the rows of one attribute on one machine; the last one holds.
def _attribute_order() -> Column:
    return F.struct("time", "attribute_deleted", F.col("attribute_value").isNotNull().alias("present"), "attribute_value")


def attribute_state(machine_attributes: DataFrame) -> DataFrame:
    """Per machine and attribute the last row by (time, deleted, value with NULL first), deletions included."""
    latest = machine_attributes.groupBy("machine_id", "attribute_name").agg(F.max(_attribute_order()).alias("last"))
    return latest.select("machine_id", "attribute_name", "last.time", "last.attribute_deleted", "last.attribute_value")


def held_attributes(state: DataFrame) -> DataFrame:
    """The attributes that machines hold by a table from :func:`attribute_state`."""
    return state.where(~F.col("attribute_deleted")).select("machine_id", "attribute_name", "attribute_value", F.col("time").alias("set_time"))


def machine_attribute_snapshot(machine_attributes: DataFrame) -> DataFrame:
    """The attributes each machine holds at the end of the trace, after all sets and deletions."""
    return held_attributes(attribute_state(machine_attributes))


def land_attributes(spark: SparkSession, table_dir: str, machine_attributes: DataFrame) -> DataFrame:
    """Merge landed attribute events into the table at ``table_dir`` and return what machines hold now.

    The table keeps deletions as rows, so an older set that lands late does not
    bring an attribute back. A state is a short log of events with the same
    outcome; batches can land late, in any split and more than once.
    """
    return held_attributes(merge_into(spark, table_dir, machine_attributes, attribute_state, attribute_state))


MACHINE_ATTRIBUTE_SNAPSHOT_SQL = """
SELECT machine_id, attribute_name, v.value AS attribute_value, v.time AS set_time FROM (
  SELECT machine_id, attribute_name,
         arg_max_null({'value': attribute_value, 'deleted': attribute_deleted, 'time': time},
                      (time, attribute_deleted, attribute_value IS NOT NULL, coalesce(attribute_value, ''))) AS v
  FROM machine_attributes GROUP BY machine_id, attribute_name)
WHERE NOT v.deleted
"""


def constraint_counts_by_operator(task_constraints: DataFrame) -> DataFrame:
    """How often each attribute is used in constraints, per comparison operator.

    A constraint is a distinct (task, operator, attribute, value); counts are
    of constraints, distinct tasks and distinct jobs.
    """
    distinct = task_constraints.select(
        *TASK_KEY, "comparison_operator", "attribute_name", "attribute_value"
    ).distinct()
    return distinct.groupBy("comparison_operator", "attribute_name").agg(
        F.count(F.lit(1)).alias("n_constraints"),
        F.count_distinct(*TASK_KEY).alias("n_tasks"),
        F.count_distinct("job_id").alias("n_jobs"),
    )


CONSTRAINT_COUNTS_BY_OPERATOR_SQL = """
SELECT comparison_operator, attribute_name, count(*) AS n_constraints,
       count(DISTINCT (job_id, task_index)) AS n_tasks, count(DISTINCT job_id) AS n_jobs
FROM (SELECT DISTINCT job_id, task_index, comparison_operator, attribute_name, attribute_value FROM task_constraints)
GROUP BY comparison_operator, attribute_name
"""


def _value_key(value: Column) -> Column:
    """Equality key of an attribute value: integers compare by value, other text exactly."""
    number = integer_key(value)
    return F.when(number.isNotNull(), F.concat_ws(":", F.lit("i"), number["length"], number["digits"])).otherwise(F.concat(F.lit("s:"), value))


def constraint_eligible_machines(
    task_constraints: DataFrame, machine_attributes: DataFrame, machine_events: DataFrame
) -> DataFrame:
    """For each distinct placement constraint, how many machines up at the end satisfy it.

    Equality is an equi-join on a normalised value key; "not equal" is the up
    machines minus the equal ones. "Less than" and "greater than" count machine
    values below or above the constraint's by a running count over values in
    order, per attribute, instead of pairing every constraint with every machine.
    """
    up = machine_state_current(machine_events).where(F.col("is_up")).select("machine_id")
    attrs = machine_attribute_snapshot(machine_attributes).join(up, "machine_id", "left_semi")
    n_up = up.select(F.count(F.lit(1))).scalar()

    keys = task_constraints.groupBy("comparison_operator", "attribute_name", "attribute_value").agg(
        F.count_distinct(*TASK_KEY).alias("n_tasks")
    )
    holders = attrs.groupBy("attribute_name").agg(F.count(F.lit(1)).alias("n_holders"))
    equal = attrs.groupBy("attribute_name", _value_key(F.col("attribute_value")).alias("_key")).agg(
        F.count(F.lit(1)).alias("n_equal")
    )

    machine_ints = (
        attrs.select("attribute_name", integer_key(F.col("attribute_value")).alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy("attribute_name", "v")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select("attribute_name", "v", "cnt", F.lit(None).cast("string").alias("attribute_value"), F.lit(0).alias("is_c"))
    )
    bounds = (
        keys.where(F.col("comparison_operator").isin(LESS_THAN, GREATER_THAN))
        .select("attribute_name", "attribute_value")
        .distinct()
        .select(
            "attribute_name",
            integer_key(F.col("attribute_value")).alias("v"),
            F.lit(0).cast("bigint").alias("cnt"),
            "attribute_value",
            F.lit(1).alias("is_c"),
        )
        .where(F.col("v").isNotNull())
    )
    by_name = Window.partitionBy("attribute_name")
    below = by_name.orderBy(F.col("v"), F.col("is_c").desc()).rowsBetween(Window.unboundedPreceding, 0)
    at_or_below = by_name.orderBy(F.col("v"), F.col("is_c")).rowsBetween(Window.unboundedPreceding, 0)
    ranks = (
        machine_ints.unionByName(bounds)
        .select(
            "*",
            F.sum("cnt").over(below).alias("n_less"),
            (F.sum("cnt").over(by_name) - F.sum("cnt").over(at_or_below)).alias("n_greater"),
        )
        .where(F.col("is_c") == 1)
        .select("attribute_name", "attribute_value", "n_less", "n_greater")
    )

    joined = (
        keys.withColumn("_key", _value_key(F.col("attribute_value")))
        .join(holders, "attribute_name", "left")
        .join(equal, ["attribute_name", "_key"], "left")
        .join(ranks, ["attribute_name", "attribute_value"], "left")
    )
    op = F.col("comparison_operator")
    eq_count = F.when(F.col("attribute_value").isNull(), F.coalesce("n_holders", F.lit(0))).otherwise(
        F.coalesce("n_equal", F.lit(0))
    )
    eligible = (
        F.when(op == EQUAL, eq_count)
        .when(op == NOT_EQUAL, n_up - eq_count)
        .when(op == LESS_THAN, F.coalesce("n_less", F.lit(0)))
        .when(op == GREATER_THAN, F.coalesce("n_greater", F.lit(0)))
    )
    return joined.select(
        "comparison_operator",
        "attribute_name",
        "attribute_value",
        eligible.cast("bigint").alias("n_eligible"),
        "n_tasks",
    )


CONSTRAINT_ELIGIBLE_MACHINES_SQL = f"""
WITH up AS (SELECT machine_id FROM ({MACHINE_STATE_CURRENT_SQL}) WHERE is_up),
a AS (SELECT s.* FROM ({MACHINE_ATTRIBUTE_SNAPSHOT_SQL}) s SEMI JOIN up USING (machine_id)),
k AS (SELECT comparison_operator, attribute_name, attribute_value,
             count(DISTINCT (job_id, task_index)) AS n_tasks
      FROM task_constraints GROUP BY ALL),
pairs AS (
  SELECT k.comparison_operator AS op, k.attribute_name, k.attribute_value AS cv, up.machine_id,
         a.attribute_value AS mv, a.machine_id IS NOT NULL AS holds
  FROM k CROSS JOIN up
  LEFT JOIN a ON a.machine_id = up.machine_id AND a.attribute_name = k.attribute_name),
m AS (
  SELECT *, holds AND (cv IS NULL OR
          CASE WHEN regexp_full_match(cv, '[+-]?[0-9]+') AND regexp_full_match(coalesce(mv, ''), '[+-]?[0-9]+')
               THEN TRY_CAST(cv AS HUGEINT) = TRY_CAST(mv AS HUGEINT) ELSE cv = mv END) AS eq,
        holds AND regexp_full_match(coalesce(cv, ''), '[+-]?[0-9]+') AND regexp_full_match(coalesce(mv, ''), '[+-]?[0-9]+') AS ints
  FROM pairs)
SELECT k.comparison_operator, k.attribute_name, k.attribute_value,
       (SELECT count(*) FROM m WHERE m.op = k.comparison_operator AND m.attribute_name = k.attribute_name
          AND m.cv IS NOT DISTINCT FROM k.attribute_value
          AND CASE k.comparison_operator WHEN 0 THEN coalesce(eq, false) WHEN 1 THEN NOT coalesce(eq, false)
                   WHEN 2 THEN ints AND TRY_CAST(mv AS HUGEINT) < TRY_CAST(cv AS HUGEINT)
                   WHEN 3 THEN ints AND TRY_CAST(mv AS HUGEINT) > TRY_CAST(cv AS HUGEINT) END) AS n_eligible,
       k.n_tasks
FROM k
"""


def satisfies(operator: Column, wanted: Column, holds: Column, value: Column) -> Column:
    """Whether a machine that ``holds`` an attribute with ``value`` meets a constraint; unknown operators are never met."""
    equal = holds & F.coalesce(wanted.isNull() | (_value_key(value) == _value_key(wanted)), F.lit(False))
    less, greater = integer_key(value) < integer_key(wanted), integer_key(value) > integer_key(wanted)
    met = F.when(operator == EQUAL, equal).when(operator == NOT_EQUAL, ~equal).when(operator == LESS_THAN, holds & less).when(operator == GREATER_THAN, holds & greater)
    return F.coalesce(met, F.lit(False))


def attribute_intervals(machine_attributes: DataFrame) -> DataFrame:
    """When each machine held which value of an attribute: from ``valid_from`` until before ``valid_to`` (NULL: for good).

    Of several rows at one time the last in their order holds. The table describes the cluster, so
    a window holds what happened to one attribute of one machine.
    """
    moments = machine_attributes.groupBy("machine_id", "attribute_name", F.col("time").alias("valid_from")).agg(F.max(_attribute_order()).alias("last"))
    until = F.lead("valid_from").over(Window.partitionBy("machine_id", "attribute_name").orderBy("valid_from"))
    held = moments.withColumn("valid_to", until).where(~F.col("last.attribute_deleted"))
    return held.select("machine_id", "attribute_name", "valid_from", "valid_to", F.col("last.attribute_value").alias("held_value"))


def placement_constraint_audit(task_events: DataFrame, task_constraints: DataFrame, machine_attributes: DataFrame) -> DataFrame:
    """For every placement of a constrained task, how many of its constraints the chosen machine failed at that moment.

    An as-of join: each constraint of a placement meets the one interval of the
    machine's attribute that covers the placement's start, if there is one.
    """
    placed = task_resubmission_chains(task_events).where(F.col("machine_id").isNotNull()).select(*TASK_KEY, "attempt", "machine_id", "start_time")
    wanted = task_constraints.select(*TASK_KEY, "comparison_operator", "attribute_name", "attribute_value").distinct()
    asked = placed.join(wanted, TASK_KEY)
    held = attribute_intervals(machine_attributes)
    at_start = (
        (asked["machine_id"] == held["machine_id"])
        & (asked["attribute_name"] == held["attribute_name"])
        & (held["valid_from"] <= asked["start_time"])
        & (held["valid_to"].isNull() | (held["valid_to"] > asked["start_time"]))
    )
    met = satisfies(asked["comparison_operator"], asked["attribute_value"], held["valid_from"].isNotNull(), held["held_value"])
    judged = asked.join(held, at_start, "left").select(*TASK_KEY, "attempt", asked["machine_id"], "start_time", met.alias("met"))
    return judged.groupBy(*TASK_KEY, "attempt", "machine_id", "start_time").agg(F.count(F.lit(1)).alias("n_constraints"), F.count_if(~F.col("met")).alias("n_unmet"))


PLACEMENT_CONSTRAINT_AUDIT_SQL = f"""
WITH p AS (SELECT * FROM ({TASK_RESUBMISSION_CHAINS_SQL}) WHERE machine_id IS NOT NULL),
k AS (SELECT DISTINCT job_id, task_index, comparison_operator AS op, attribute_name, attribute_value AS cv FROM task_constraints),
s AS (SELECT p.job_id, p.task_index, attempt, p.machine_id, p.start_time, op, k.attribute_name, cv,
             arg_max_null({{'value': a.attribute_value, 'held': NOT a.attribute_deleted}},
                          (a.time, a.attribute_deleted, a.attribute_value IS NOT NULL, coalesce(a.attribute_value, ''))) AS v
      FROM p JOIN k USING (job_id, task_index) LEFT JOIN machine_attributes a
           ON a.machine_id = p.machine_id AND a.attribute_name = k.attribute_name AND a.time <= p.start_time GROUP BY ALL),
m AS (SELECT *, coalesce(v.held, false) AS held, v.value AS mv,
             regexp_full_match(coalesce(cv, ''), '[+-]?[0-9]+') AND regexp_full_match(coalesce(v.value, ''), '[+-]?[0-9]+') AS ints FROM s),
e AS (SELECT *, held AND coalesce(cv IS NULL OR CASE WHEN ints THEN TRY_CAST(cv AS HUGEINT) = TRY_CAST(mv AS HUGEINT) ELSE cv = mv END, false) AS eq FROM m)
SELECT job_id, task_index, attempt, machine_id, start_time, count(*) AS n_constraints,
       count(*) FILTER (WHERE NOT CASE op WHEN 0 THEN eq WHEN 1 THEN NOT eq
                        WHEN 2 THEN held AND ints AND TRY_CAST(mv AS HUGEINT) < TRY_CAST(cv AS HUGEINT)
                        WHEN 3 THEN held AND ints AND TRY_CAST(mv AS HUGEINT) > TRY_CAST(cv AS HUGEINT) END) AS n_unmet
FROM e GROUP BY ALL
"""
