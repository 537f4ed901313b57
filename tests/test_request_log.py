"""Test request validation and route parsing. All requests are synthetic, and many are intentionally malformed."""

from filmlake.request_log.protocol import with_route, with_status
from filmlake.request_log.queries import process_request_log
from tests.support import make_df, collect_rows

NOW = "1700000000"

EXPECTED_STATUSES = {
    ("read", "/api/categories/1", NOW, None): "1 Ok",
    ("delete", "/", " +7\u00a0", "ignored"): "1 Ok",
    ("echo", "/x", "-9223372036854775808", "any text"): "1 Ok",
    ("create", "/api/things", NOW, '{"id":1,"name":"tea"}'): "1 Ok",
    ("update", "/api/things", NOW, '{"a":1,"a":2}'): "1 Ok",
    ("create", "/api/things", NOW, "null"): "1 Ok",
    (None, None, None, None): "missing method",
    ("", "/api/things", NOW, None): "missing method",
    ("fetch", "/api/things", NOW, None): "4 illegal method",
    ("CREATE", "/api/things", NOW, None): "4 illegal method, missing body",
    ("read", "", NOW, None): "4 missing path",
    ("read", "\u3000", None, None): "4 missing path, missing date",
    ("read", " /api/things", "1.5", None): "4 invalid path, illegal date",
    ("read", "/api/things", "2025-03-09 02:30:00", None): "4 illegal date",
    ("read", "/api/things", "9223372036854775808", None): "4 illegal date",
    ("read", "/api/things", "１２３", None): "4 illegal date",
    ("create", "/api/things", NOW, None): "4 missing body",
    ("update", "/api/things", NOW, ""): "4 missing body",
    ("echo", "/api/things", NOW, None): "4 missing body",
    ("create", "/api/things", NOW, "plain words"): "4 illegal body",
    ("update", "/api/things", NOW, " "): "4 illegal body",
    ("update", "/api/things", NOW, '{"a":1} x'): "4 illegal body",
    (
        "Update",
        "x",
        "x",
        "{'a':1}",
    ): "4 illegal method, invalid path, illegal date, illegal body",
    None: "4 Missing method, missing path, missing date",
}

EXPECTED_ROUTES = {
    "/api/categories": (True, "/api/categories", None, False),
    "/api/categories/5": (True, "/api/categories", "5", True),
    "\u2003a//B/ c?x=1/d\t": (True, "/a/B", " c?x=1", True),
    "http://host/api": (True, "/http:/host", "api", True),
    "/api/": (False, None, None, False),
    " ": (False, None, None, False),
    None: (False, None, None, False),
}


def make_request_log(spark, requests):
    return make_df(
        spark,
        [(request_id, None, request) for request_id, request in enumerate(requests)],
        "requests",
    )


def test_with_status_validates_requests(spark):
    validated = with_status(make_request_log(spark, EXPECTED_STATUSES)).orderBy(
        "request_id"
    )
    assert (
        dict(zip(EXPECTED_STATUSES, (row.status for row in validated.collect())))
        == EXPECTED_STATUSES
    )


def test_with_route_parses_paths(spark):
    routed = with_route(
        make_request_log(spark, [("read", path, NOW, None) for path in EXPECTED_ROUTES])
    ).orderBy("request_id")
    assert (
        dict(
            zip(
                EXPECTED_ROUTES,
                collect_rows(routed.select("parsed", "route", "id", "has_id")),
            )
        )
        == EXPECTED_ROUTES
    )
