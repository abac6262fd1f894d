"""The CSV line acceptance rule against a plain-Python statement of the same rule,
on generated lines (made up for the test), including odd ones."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.schemas import CRM_SALES_DETAILS
from salesmart.sources import landing

NUMBER_AT = {3, 4, 5, 6, 7, 8}
LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1


def expected(line: str):
    fields = line.split(",")
    if len(fields) != 9:
        return None
    out = []
    for i, f in enumerate(fields):
        if f in ("", "\\N"):
            out.append(None)
        elif i in NUMBER_AT:
            body = f[1:] if f.startswith("-") else f
            if not body or not body.isascii() or not body.isdigit():
                return None
            value = int(f)
            if not LONG_MIN <= value <= LONG_MAX:
                return None
            out.append(value)
        else:
            out.append(f)
    return tuple(out)


field = st.one_of(st.just(""), st.just("\\N"), st.just("n/a"), st.just('"x'), st.just(" 7"),
                  st.just("+5"), st.just("-0"), st.just("007"), st.just("9223372036854775808"),
                  st.just("-9223372036854775808"), st.integers(-10 ** 12, 10 ** 12).map(str),
                  st.text(alphabet="abcXYZ -_Öé\"", max_size=6))
line = st.lists(field, min_size=7, max_size=11).map(",".join)


@settings(max_examples=10, deadline=None)
@given(st.lists(line, min_size=20, max_size=60))
def test_acceptance_matches_rule(spark, lines):
    rows = [("f.csv", i + 2, text) for i, text in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_path string, line_number long, line string")
    got = {r.line_number: tuple(r)[:9] for r in landing.parse_csv_lines(df, CRM_SALES_DETAILS).collect()}
    for _, number, text in rows:
        assert got.get(number) == expected(text), text
