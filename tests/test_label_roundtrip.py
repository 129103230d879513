"""Rendering code/label pairs as format-file text and parsing them back returns the pairs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmart.plans import star

# Printable label text without line breaks; quotes, '=', ';' and commas included.
LABEL_CHARS = st.characters(min_codepoint=32, max_codepoint=126)
labels = st.text(LABEL_CHARS, min_size=1, max_size=30).map(str.strip).filter(bool)
codes = st.text(st.sampled_from("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"), min_size=1, max_size=4)
blocks = st.dictionaries(codes, labels, min_size=1, max_size=8)


def render(pairs: dict[str, str], quoted: bool, padding: str) -> str:
    lines = ["/* generated */", "  value $i94prtl" if quoted else "  value i94cntyl"]
    for code, label in pairs.items():
        escaped = label.replace("'", "''")
        key = f"'{code}'" if quoted else code
        lines.append(f"   {key}{padding}={padding}'{escaped}'")
    lines.append(";")
    return "\r\n".join(lines) + "\r\n"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files=st.lists(st.tuples(blocks, st.booleans(), st.sampled_from([" ", "\t", "  \t "])), min_size=1, max_size=6))
def test_render_then_parse_returns_the_pairs(spark, files):
    rows = [(f"f{i:02d}.sas", render(pairs, quoted, pad)) for i, (pairs, quoted, pad) in enumerate(files)]
    entries = star.parse_label_entries(spark.createDataFrame(rows, "file_name string, body string")).collect()
    got: dict[str, dict[str, str]] = {}
    for e in entries:
        got.setdefault(e["file_name"], {})[e["code"]] = e["label"]
    expected = {f"f{i:02d}.sas": pairs for i, (pairs, _, _) in enumerate(files)}
    assert got == expected
