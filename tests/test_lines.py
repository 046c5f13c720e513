"""Landed-line rules on hand-written lines: trimming, NA, carriage returns, exponents, headers, blanks."""

from __future__ import annotations

from tracewright.sources import lines

# Made-up landed lines for the test; values are arbitrary but shaped like trace rows.
TASK_OK = "100,,42,7, 9 ,1,userhash,2,3,5e-2,0.50000000,NA,TRUE"
TASK_CR = "100,,42,8,9,1,userhash,,3,0.1,0.2,0.3,0\r"
TASK_SHORT = "100,,42,7"
TASK_LONG = TASK_OK + ",extra"
TASK_MISSING = "NA,,42,7,9,1,u,2,3,0.1,0.2,0.3,0"
TASK_BADTYPE = "100.5,,42,7,9,1,u,2,3,0.1,0.2,0.3,0"
TASK_BADBOOL = "100,,42,7,9,1,u,2,3,0.1,0.2,0.3,yes"
HEADER = "time,missing_info,job_id,task_index,machine_id,event_type,user,scheduling_class,priority,a,b,c,d"
MACHINE_SHORT = "0,3,0,p,,"
MACHINE_FULL = "0,3,0,p,,0.5"


def _landed(spark, rows):
    data = [(i + 1, source, f"{source}/shard-{shard}.csv", n, line) for i, (source, shard, n, line) in enumerate(rows)]
    return spark.createDataFrame(data, "landed_at long, source string, shard string, line_number long, line string")


def test_task_lines_parse_and_quarantine(spark):
    rows = [
        ("task_events", 0, 1, TASK_OK),
        ("task_events", 0, 2, TASK_CR),
        ("task_events", 0, 3, TASK_SHORT),
        ("task_events", 0, 4, TASK_LONG),
        ("task_events", 0, 5, TASK_MISSING),
        ("task_events", 0, 6, TASK_BADTYPE),
        ("task_events", 0, 7, TASK_BADBOOL),
        ("task_events", 0, 8, HEADER),
        ("task_events", 0, 9, ""),
        ("task_events", 0, 1, TASK_OK),
    ]
    landed = _landed(spark, rows)
    typed = {r.line_number: r for r in lines.parse_lines(landed, "task_events").collect()}
    assert sorted(typed) == [1, 2]
    ok = typed[1]
    assert ok.landed_at == 1 and ok.machine_id == 9 and ok.cpu_request == 0.05 and ok.memory_request == 0.5
    assert ok.disk_space_request is None and ok.different_machines_restriction is True
    assert typed[2].scheduling_class is None and typed[2].different_machines_restriction is False
    reasons = {r.line_number: r.reason for r in lines.quarantine_lines(landed).collect()}
    assert reasons == {3: "field_count", 4: "field_count", 5: "mandatory", 6: "type", 7: "type", 8: "type",
                       9: "field_count"}
    (tally,) = lines.line_tallies(landed).collect()
    assert (tally.n_lines, tally.n_valid, tally.n_quarantined, tally.n_redelivered) == (9, 2, 7, 1)


def test_machine_lines_positional_split(spark):
    landed = _landed(spark, [("machine_events", 1, 1, MACHINE_SHORT), ("machine_events", 1, 2, MACHINE_FULL),
                             ("machine_events", 1, 3, ""), ("machine_events", 1, 4, ",,,")])
    got = {r.line_number: r for r in lines.parse_machine_event_lines(landed).collect()}
    assert got[1].fields == ["0", "3", "0", "p"] and got[1].is_short and got[1].cpus is None
    assert got[2].fields == ["0", "3", "0", "p", "", "0.5"] and not got[2].is_short and got[2].cpus is None
    assert got[3].fields == [] and got[3].machine_id is None and got[3].is_short
    assert got[4].fields == []


def test_audit_counts_every_mandatory_column(spark):
    landed = _landed(spark, [("task_events", 0, 1, TASK_MISSING), ("task_events", 0, 2, TASK_SHORT)])
    got = {(r.source, r.column_name): r.n_missing for r in lines.audit_required_fields(landed).collect()}
    assert len(got) == 16
    assert got[("task_events", "time")] == 1
    assert got[("task_events", "priority")] == 1
    assert got[("task_events", "job_id")] == 0
    assert got[("job_events", "time")] == 0
