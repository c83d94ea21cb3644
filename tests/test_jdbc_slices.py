"""Time-slice predicates of the JDBC ledger copy select every row exactly once."""

from datetime import datetime, timedelta

import duckdb
import pytest

from settlekit.sources.jdbc import time_slice_predicates


def _legs():
    # Posting times: inside the span, on slice edges, on both ends, outside it, and NULL.
    start = datetime(2024, 1, 1)
    times = [start + timedelta(minutes=17 * i) for i in range(400)]
    times += [start, datetime(2024, 1, 2), datetime(2024, 1, 2, 0, 0, 0, 1), datetime(2023, 12, 31, 23, 59, 59)]
    times += [datetime(2024, 1, 1, 5), datetime(2024, 1, 1, 4, 59, 59, 999999), None, None]
    con = duckdb.connect()
    con.execute("CREATE TABLE ledger (id INTEGER, created_at TIMESTAMP)")
    con.executemany("INSERT INTO ledger VALUES (?, ?)", list(enumerate(times)))
    return con, len(times)


@pytest.mark.parametrize("step", [timedelta(hours=1), timedelta(minutes=7), timedelta(days=3)])
def test_every_row_in_exactly_one_slice(step):
    con, n = _legs()
    clauses = time_slice_predicates(datetime(2024, 1, 1), datetime(2024, 1, 2), step)
    hits = []
    for clause in clauses:
        hits += [r[0] for r in con.execute(f"SELECT id FROM ledger WHERE {clause}").fetchall()]
    assert sorted(hits) == list(range(n))


def test_slices_follow_the_step_and_stop_at_the_end():
    clauses = time_slice_predicates(datetime(2024, 1, 1), datetime(2024, 1, 1, 2, 30), timedelta(hours=1))
    assert len(clauses) == 3 + 2
    assert clauses[2] == (
        "created_at >= TIMESTAMP '2024-01-01 02:00:00' AND created_at < TIMESTAMP '2024-01-01 02:30:00'"
    )
    with pytest.raises(ValueError):
        time_slice_predicates(datetime(2024, 1, 1), datetime(2024, 1, 2), timedelta(0))
