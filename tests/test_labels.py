"""Label-file parsing: blocks, entries, later-wins and whole-text reads."""

from __future__ import annotations

import pytest

from starmart.jobs.staging import EmptyLabelBlock, stage_labels
from starmart.operators.lines import lines_from_bodies
from starmart.plans import star
from starmart.sources.readers import scan_text_files

# A made-up format file in the syntax of the real one: padded labels, a doubled
# quote, a padded quoted code, tabs around '=', a terminator on its own line,
# a blank line inside a block, '=' and ';' inside labels, and a comment list.
SAMPLE = "\r\n".join(
    [
        "proc format library=library ;",
        "/* ORIGIN - country codes */",
        "  value i94cntyl",
        "   901 =  'NORTHLAND, Upper (by sea)'",
        "    0  =  'INVALID: NOWHERE '",
        "   903 =  'SOUTHLAND' ;",
        "  value $i94prtl",
        "   'QAA'\t=\t'ALDER BAY, QA     '",
        "",
        "   '007'\t=\t'KING''S FERRY, QB'",
        "   'QC ' \t=\t'CEDAR POINT'",
        "   'QD'\t=\t'a=b; c'",
        ";",
        "value i94addrl",
        "\t'QA'='QUARTZ'",
        "\t'99'='Everything else' ;",
        "/* PURPOSE - a list in a comment, not a block:",
        "   1 = Work",
        "*/",
        "run ;",
        "",
    ]
)


def files(spark, *bodies):
    return spark.createDataFrame([(f"f{i}.sas", b) for i, b in enumerate(bodies)], "file_name string, body string")


def as_dict(df, label):
    return {r["code"]: r[label] for r in df.collect()}


def test_code_tables_from_sample(spark):
    label_files = files(spark, SAMPLE)
    assert as_dict(star.country_code(label_files), "country") == {
        "901": "NORTHLAND, Upper (by sea)",
        "0": "INVALID: NOWHERE",
        "903": "SOUTHLAND",
    }
    assert as_dict(star.city_code(label_files), "city") == {
        "QAA": "ALDER BAY, QA",
        "007": "KING'S FERRY, QB",
        "QC": "CEDAR POINT",
        "QD": "a=b; c",
    }
    assert as_dict(star.state_code(label_files), "state") == {"QA": "QUARTZ", "99": "Everything else"}


def test_entries_keep_block_and_position(spark):
    entries = star.parse_label_entries(files(spark, SAMPLE)).collect()
    assert [(e["block"], e["line_no"], e["code"]) for e in entries if e["block"] == "$i94prtl"] == [
        ("$i94prtl", 8, "QAA"),
        ("$i94prtl", 10, "007"),
        ("$i94prtl", 11, "QC"),
        ("$i94prtl", 12, "QD"),
    ]
    assert all(e["block"] != "" for e in entries)
    assert not any(e["code"] == "1" for e in entries)  # the comment list is not a block


def test_lines_split_at_crlf_and_lf(spark):
    body = "a\r\nb\n\r\nlast\r\n"
    lines = lines_from_bodies(files(spark, body, "", "one")).orderBy("file_name", "line_no").collect()
    assert [(r["file_name"], r["line_no"], r["line"]) for r in lines] == [
        ("f0.sas", 1, "a"), ("f0.sas", 2, "b"), ("f0.sas", 3, ""), ("f0.sas", 4, "last"), ("f2.sas", 1, "one"),
    ]


def test_later_entry_wins_across_files_and_lines(spark):
    first = "value i94addrl\n'QA'='OLD'\n'QB'='KEEP' ;\n"
    second = "value i94addrl\n'QA'='NEWER'\n'QA'='NEWEST'\n'QC'='ADDED' ;\n"
    got = as_dict(star.state_code(files(spark, first, second)), "state")
    assert got == {"QA": "NEWEST", "QB": "KEEP", "QC": "ADDED"}


def test_job_labels_fails_without_writing_when_a_block_is_empty(spark, tmp_path):
    no_states = "value i94cntyl\n1 = 'A' ;\nvalue $i94prtl\n'P' = 'B' ;\n"
    with pytest.raises(EmptyLabelBlock):
        stage_labels(files(spark, no_states), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_text_files_read_whole_in_parallel(spark, tmp_path):
    folder = tmp_path / "formats"
    folder.mkdir()
    (folder / "a.sas").write_bytes(SAMPLE.encode("ascii"))
    (folder / "b.sas").write_bytes("value i94addrl\r\n'ZZ'='LATER' ;\r\n".encode("ascii"))
    read = scan_text_files(spark, f"file://{folder}")
    assert read.count() == 2
    states = as_dict(star.state_code(read), "state")
    assert states == {"QA": "QUARTZ", "99": "Everything else", "ZZ": "LATER"}
