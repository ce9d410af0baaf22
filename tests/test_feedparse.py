from pyspark.sql import types as T

from tillwatch.operators.feedparse import split_line
from tillwatch.operators.feedparse import parse_order_lines, quarantine_order_lines

SCHEMA = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("value", T.StringType())])

# Invented feed lines covering the strict parsing rules.
LINES = {
    1: ("1,create,,5,extra", (1, "create", "", 5)),
    2: ("1,CREATE,,5", (1, "CREATE", "", 5)),
    3: ("1,create,,", None),
    4: ("1,create", None),
    5: ("", None),
    6: ("a,create,,5", None),
    7: ("1,create,, 5", None),
    8: ("1,create,,5.0", None),
    9: ("１２,pay,t1,１７", (12, "pay", "t1", 17)),
    10: ("+7,pay,t2,-1772411137", (7, "pay", "t2", -1772411137)),
    11: ("12345678901234567890,pay,,5", None),
    12: ("9223372036854775807,pay,,-9223372036854775808", (9223372036854775807, "pay", "", -9223372036854775808)),
    13: ("﻿3,pay,x,5", None),
    14: ("3,pay,x,5\r", None),
    15: ("3;pay;x;5", None),
    16: (" 3,pay,x,5", None),
    17: ("4, pay ,,6,,,", (4, " pay ", "", 6)),
    18: ("5,pay,,7", (5, "pay", "", 7)),
}


def frame(spark):
    rows = [(k, v) for k, (v, _) in LINES.items()] + [(18, LINES[18][0])]   # line 18 delivered twice
    return spark.createDataFrame(rows, SCHEMA)


def test_valid_lines(spark):
    got = {r.line_no: (r.order_id, r.event_type, r.tx_id, r.event_time)
           for r in parse_order_lines(frame(spark)).collect()}
    assert got == {k: exp for k, (_, exp) in LINES.items() if exp is not None}


def test_every_line_in_exactly_one_output(spark):
    df = frame(spark)
    good = [r.line_no for r in parse_order_lines(df).collect()]
    bad = [r.line_no for r in quarantine_order_lines(df).collect()]
    assert sorted(good + bad) == sorted(LINES)
    q = {r.line_no: r.value for r in quarantine_order_lines(df).collect()}
    assert q[13] == "﻿3,pay,x,5" and q[14] == "3,pay,x,5\r"


def test_only_commas_at_the_very_end_are_trailing_fields(spark):
    lines = spark.createDataFrame([(1, "1,pay,x,5,\r"), (2, "1,pay,x,5\r"), (3, "1,pay,x,5,,")], "line_no long, value string")
    good = {r.line_no for r in split_line(lines).where("reason is null").collect()}
    assert good == {1, 3}


def test_fields_are_split_once_a_line(spark):
    events = split_line(frame(spark)).where("reason is null").select("_order_id", "_event_time")
    assert events._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
