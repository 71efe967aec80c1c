"""The filter interaction audit against its SQL and against filters applied one after the other."""

from __future__ import annotations

import itertools
import os
import random

import duckdb
import pytest

from eventflow.llm import filter_audit
from tests.conftest import rows_of


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_equals_its_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = filter_audit.document_filter_audit(spark, path)
    con = duckdb.connect()
    for table in ("documents", "labels"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{path}/{table}.parquet'")
    want = con.sql(filter_audit.DOCUMENT_FILTER_AUDIT_SQL)
    assert sorted(want.fetchall()) == rows_of_in(got, want.columns)


def rows_of_in(df, columns) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()))


def test_audit_equals_filters_applied_in_turn(spark):
    draw = random.Random(3)
    maybe = lambda *values: draw.choice(values)
    rows = [(maybe("a", "b", None, ""), maybe(True, False, None), maybe(True, False), maybe(True, False), maybe(0, 1, None, 5)) for _ in range(200)]
    docs = spark.createDataFrame(rows, "Part string, X boolean, Y boolean, Z boolean, cost int")
    got = {(r.part, r.filter_order, r.step): r for r in filter_audit.audit_filters(docs, ["X", "Y", "Z"], "Part", ["cost"]).collect()}
    assert len(got) == 3 * 6 * 3
    for part in ("a", "b", ""):
        own = [r for r in rows if (r[0] or "") == part]
        for order in itertools.permutations("XYZ"):
            left = own
            for step, name in enumerate(order, 1):
                fails = lambda r, f=name: bool(r["_XYZ".index(f)])
                gone, row = [r for r in left if fails(r)], got[part, "".join(order), step]
                left = [r for r in left if not fails(r)]
                assert (row.kept, row.removed, row.cost_lost) == (len(left), len(gone), sum(r[4] or 0 for r in gone))
                assert row.redundant == sum(map(fails, own)) - len(gone)
                assert row.unique_fails == sum(fails(r) and sum(map(bool, r[1:4])) == 1 for r in own)
                assert row.shapley == sum(r.removed for k, r in got.items() if k[0] == part and k[1][k[2] - 1] == name)


def test_odd_tables(spark):
    schema = "doc_id bigint, text string, source string, A int"
    assert filter_audit.document_failures(spark.createDataFrame([], schema)).count() == 0
    none = spark.createDataFrame([], "x boolean, part string")
    assert filter_audit.audit_filters(none, ["x"], "part", []).count() == 0
    rows = [(None, "same", "s", 1), (2, "same", None, 1), (3, "same", "s", 1), (3, "same", "s", 1), (4, None, "s", 1), (5, "", "s", 1),
            (6, "word " * 400_000, "s", 1)]
    got = sorted((r.doc_id or 0, r.A, r.B, r.E) for r in filter_audit.document_failures(spark.createDataFrame(rows, schema)).collect())
    assert got == [(0, True, False, False), (2, True, False, False), (3, True, False, True), (3, True, False, True),
                   (4, True, False, False), (5, True, False, True), (6, False, True, False)]
    with pytest.raises(ValueError):
        filter_audit.audit_filters(none, [], "part", [])
