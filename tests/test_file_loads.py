"""Loading raw files, from tables of lines and from text files at several paths."""

import re
from datetime import datetime

import pytest

from ridgeline.operators import filelines
from ridgeline.operators.clicklog import EVENT_COLUMNS, parse_events
from ridgeline.plans import files
from ridgeline.sources.files import CLICK_LOG_FIELDS, LISTING_EVENT_FIELDS
from tests.helpers import rows_of

GOOD = "1\tedit contact form\t2026-03-01 10:00:00\tOakhaven\tV1\tUsed\t2015\tAcme\tHauler\tnull\tPickup\tCrew Cab\t18250.0\t64000\tt\tB:A"


def comma_fields(line):
    """The fields of a line read character by character, or None where a quoted field is not closed before a comma."""
    fields, i = [], 0
    while True:
        if line[i:i + 1] == '"':
            field, i = "", i + 1
            while line[i:i + 1] != '"' or line[i:i + 2] == '""':
                if i >= len(line):
                    return None
                field += line[i]
                i += 2 if line[i] == '"' else 1
            i += 1
            if i < len(line) and line[i] != ",":
                return None
        else:
            end = line.find(",", i)
            end = len(line) if end < 0 else end
            field, i = line[i:end], end
        fields.append(field)
        if i >= len(line):
            return fields
        i += 1


def typed_listing(fields):
    def number(text, kind, shape):
        return kind(text) if text and re.fullmatch(shape, text) else None

    f = dict(zip(LISTING_EVENT_FIELDS, [None if x in ("", "null") else x for x in fields]))
    f["year"], f["mileage"] = (number(f[k], int, "-?[0-9]+") for k in ("year", "mileage"))
    f["price"] = number(f["price"], float, r"-?[0-9]+(\.[0-9]*)?")
    try:
        f["event_time"] = datetime.fromisoformat(f["event_time"]) if re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", f["event_time"] or "") else None
    except ValueError:
        f["event_time"] = None
    return tuple(f.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listing_lines_read_character_by_character(spark, data_root, folder, scratch):
    expected = []
    for r in spark.read.parquet(f"{data_root}/{folder}/listing_files.parquet").collect():
        fields = comma_fields((r["value"] or "").removesuffix("\r"))
        if fields and len(fields) == 10 and tuple(fields) != LISTING_EVENT_FIELDS:
            expected.append((r["line_id"], r["file_name"], *typed_listing(fields)))
    found = files.listing_file_load_job(spark, f"{data_root}/{folder}", f"{scratch}/out")
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


@pytest.mark.parametrize(("line", "outcome", "reason", "model"), [
    ('1,visit badges,,V1,New,2020,Acme,"City, long ""X""",5,6', "accepted", None, 'City, long "X"'),
    ('"1","","","","","","","","",""', "accepted", None, None),
    (',,,,,,,5" lift,,', "accepted", None, '5" lift'),
    (',,,,,,,"null",,\r', "accepted", None, None),
    (',,,,,,,"a,b,,', "rejected", "quotes", None),
    (',,,,,,,"a"b,,', "rejected", "quotes", None),
    (',,,,,,,,', "rejected", "fields", None),
    (',,,,,,,,,,', "rejected", "fields", None),
    ('"a,b"', "rejected", "fields", None),
    (",".join(f'"{f}"' for f in LISTING_EVENT_FIELDS), "skipped", None, None),
    (" \t\r", "skipped", None, None),
    (None, "skipped", None, None),
    (',,,,,,,"' + 'x""' * 200_000 + '",,', "accepted", None, 'x"' * 200_000),
    ("," * 200_000, "rejected", "fields", None)], ids=range(14))
def test_listing_line_rules(spark, line, outcome, reason, model):
    row = filelines.listing_lines(spark.createDataFrame([(1, "f", line)], "line_id bigint, file_name string, value string")).first()
    assert (row["outcome"], row["reason"]) == (outcome, reason)
    assert outcome != "accepted" or row["model"] == model


def test_click_lines_equal_the_typed_log(spark, odd, scratch):
    lines = spark.read.parquet(f"{odd}/click_files.parquet")
    split = [(r["line_id"], r["file_name"], *(r["value"] or "").removesuffix("\r").split("\t")) for r in lines.collect()]
    raw = spark.createDataFrame([x for x in split if len(x) == 18 and x[2] not in ("", "null")], ["line_id", "file_name", *CLICK_LOG_FIELDS])
    first = {}
    for x in sorted(raw.collect()):
        first.setdefault(tuple(x[2:]), tuple(x[:2]))
    fields = spark.createDataFrame(list(first), ",".join(f"{f} string" for f in CLICK_LOG_FIELDS))
    found = files.click_file_load_job(spark, odd, f"{scratch}/out")
    assert sorted(map(str, rows_of(found.select(*EVENT_COLUMNS)))) == sorted(map(str, rows_of(parse_events(fields).distinct())))
    counts = spark.read.parquet(f"{scratch}/out/counts").collect()
    assert sum(r["read"] for r in counts) == len(split) and sum(r["loaded"] for r in counts) == found.count()
    assert all(r["read"] == r["skipped"] + r["rejected"] + r["repeated"] + r["loaded"] for r in counts)


def test_click_files_at_several_paths(spark, scratch):
    # made-up log lines in two files; the second repeats a line, with its features in another order
    lines = {"b.tsv": [GOOD, "", GOOD.replace("V1", "V2") + "\r", GOOD + "\t", "null" + GOOD[1:]], "a.tsv": [GOOD.replace("B:A", "A:B"), GOOD.replace("2015", "20l5"), GOOD.replace("V1", '"V3"'), " \t "]}
    for name, some in lines.items():
        with open(f"{scratch}/{name}", "w", newline="") as f:
            f.write("\n".join(some))
    found = files.load_click_files(spark, [f"{scratch}/b.tsv", f"{scratch}/a.tsv"], f"{scratch}/out").select("line_id", "file_name", "vin", "features")
    assert sorted(map(tuple, found.collect())) == [(1, "b.tsv", "V1", ["A", "B"]), (3, "b.tsv", "V2", ["A", "B"]), (8, "a.tsv", '"V3"', ["A", "B"])]
    rejected = spark.read.parquet(f"{scratch}/out/rejected").select("line_id", "file_name", "reason")
    assert sorted(map(tuple, rejected.collect())) == [(4, "b.tsv", "fields"), (5, "b.tsv", "user_id"), (7, "a.tsv", "year")]
    counts = spark.read.parquet(f"{scratch}/out/counts").select("file_name", "read", "skipped", "rejected", "repeated", "loaded")
    assert sorted(map(tuple, counts.collect())) == [("a.tsv", 4, 1, 1, 1, 1), ("b.tsv", 5, 1, 2, 0, 2)]


def test_lines_of_a_split_file_keep_their_order(spark, scratch):
    with open(f"{scratch}/long.csv", "w") as f:
        f.write("\n".join(f"line {i}" for i in range(1, 20_001)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        wrong = filelines.numbered_lines(spark, [f"{scratch}/long.csv"]).filter("value <> concat('line ', line_id)")
        assert wrong.count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_no_lines(spark, scratch):
    none = spark.createDataFrame([], "line_id bigint, file_name string, value string")
    none.write.parquet(f"{scratch}/click_files.parquet")
    none.write.parquet(f"{scratch}/listing_files.parquet")
    assert files.click_file_load_job(spark, scratch).count() == files.listing_file_load_job(spark, scratch).count() == 0
