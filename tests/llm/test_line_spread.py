from __future__ import annotations

from collections import defaultdict

import made_up
from pyspark.sql import functions as F

from marketlake.llm.line_spread import drop_boilerplate


def brute_force(rows, min_sites):
    sites = defaultdict(set)
    for r in rows:
        for line in (r[1] or "").split("\n"):
            sites[line.strip(" \t\r\v\f")].add(r[3])
    out = []
    for r in rows:
        lines = (r[1] or "").split("\n")
        kept = [x for x in lines if not x.strip(" \t\r\v\f") or len(sites[x.strip(" \t\r\v\f")] - {None}) < min_sites]
        out.append((r[0], len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def test_equals_brute_force(spark):
    rows = made_up.documents(n=20)
    for line in range(60):  # line k is on k // 2 sites, some of them twice
        rows += [(1000 + 100 * line + k, f"own {line} {k}\n  line number {line}\t\nend {k}\n\n", "en", f"site{k // 2}", 1)
                 for k in range(line)]
    rows.append((99, "line number 50\nline number 50", None, None, None))
    got = drop_boilerplate(made_up.table(spark, rows), F.col("source"), 12).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, brute_force(rows, 12)))


def test_blank_lines_of_many_sites_stay(spark):
    rows = [(i, f"own {i}\r\n\r\n\t\n \t\r\nshared\r\nend {i}\r", "en", f"site{i}", 1) for i in range(12)]
    got = drop_boilerplate(made_up.table(spark, rows), F.col("source")).collect()
    assert sorted(map(tuple, got)) == sorted(brute_force(rows, 8))
    assert {(r.n_lines, r.n_removed) for r in got} == {(6, 1)}


def test_empty_table(spark):
    assert drop_boilerplate(made_up.table(spark, []), F.col("source")).collect() == []
