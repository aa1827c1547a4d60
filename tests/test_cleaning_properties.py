"""Line cleaning on generated rows: a brute-force model, idempotence and layout independence."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tuneledger.plans.frames import clean_lines
from tuneledger.sources.schemas import schema_of

from tests.compare import same_rows

# Made-up invoice lines: small id ranges so that keys repeat, NULL keys, and
# whole rows delivered twice.
line = st.tuples(
    st.integers(1, 30),
    st.one_of(st.none(), st.integers(1, 4)),
    st.one_of(st.none(), st.integers(1, 5)),
    st.sampled_from([Decimal("0.99"), Decimal("0.49"), Decimal("1.99")]),
    st.integers(0, 5),
)


def _model(rows):
    """Identical rows once; lowest line id per non-NULL (invoice, track); NULL keys all stay."""
    unique = sorted(set(rows), key=lambda r: r[0])
    kept, seen = [], set()
    for row in unique:
        key = (row[1], row[2])
        if None in key:
            kept.append(row)
        elif key not in seen:
            seen.add(key)
            kept.append(row)
    return kept


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, max_size=40), st.integers(1, 6))
def test_clean_lines_properties(spark, rows, parts):
    # Rows sharing an id are copies of one another, as in the store's extracts.
    by_id = {}
    rows = [by_id.setdefault(r[0], r) for r in rows]
    rows = rows + rows[: len(rows) // 3]
    df = spark.createDataFrame(rows, schema_of("invoice_line"))
    cleaned = clean_lines(df)
    got = cleaned.collect()
    ok, why = same_rows(got, _model(rows))
    assert ok, why
    ok, why = same_rows(clean_lines(cleaned).collect(), got)
    assert ok, why
    ok, why = same_rows(clean_lines(df.repartition(parts)).collect(), got)
    assert ok, why
