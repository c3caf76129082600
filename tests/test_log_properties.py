"""Routing and parsing agree with a plain-Python statement of the rules on random lines."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cinerank.sources import logs

INT = re.compile(r"-?[0-9]+")
DEC = re.compile(r"-?[0-9]+(\.[0-9]+)?")

# Made-up log fragments, including broken numbers, blanks and both markers.
PIECES = ["rating:", "behavior:", "score:", "\t", " ", "\r", "1", "42", "-7", "4.5", "x", "١٢", "１２",
          "click", "like ", "", "9223372036854775808", "INFO - ", ":"]


def _is_int(f):
    return bool(INT.fullmatch(f)) and -2 ** 63 <= int(f) < 2 ** 63


def expected(value):
    actor = "behavior" if "behavior:" in value else "rating" if "rating:" in value else None
    if actor is None:
        return None, value, None
    body = value.split(actor + ":")[1]
    f = body.split("\t")
    if len(f) < 4:
        return actor, body, "too_few_fields"
    ok = _is_int(f[0]) and _is_int(f[1]) and _is_int(f[3]) and (actor != "rating" or bool(DEC.fullmatch(f[2])))
    return actor, body, None if ok else "bad_number"


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(PIECES), min_size=1, max_size=12).map("".join),
                min_size=30, max_size=60))
def test_route_and_parse_match_rules(spark, values):
    lines = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)],
                                  "log_file string, line_no long, value string")
    routed = logs.with_parse_status(logs.route_log_lines(lines))
    got = {r.line_no: (r.actor, r.body, r.problem) for r in routed.collect()}
    for i, v in enumerate(values):
        assert got[i] == expected(v), (v, got[i])
