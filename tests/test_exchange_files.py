"""Deliveries of several CSV files, and tab-separated exchange with escapes."""

import os

import pytest

from reelhouse import schemas
from reelhouse.sources.landing import REQUIRED, land_deliveries
from reelhouse.sources.raw import MissingColumnsError
from reelhouse.sources.tsv_files import export_tsv, load_tsv

# Made-up values that quoting and escaping could harm.
VALUES = ['comma, "quoted"', "two\nlines", "back\\slash", "\\N", "\\n", "tab\there", " outer ", "NULL", "NA", "漢字 é", "\\\\t", 'ends with "', "a\r\nb"]


def write_delivery(folder, tables, sizes):
    """CSV files with the records of each table in order, as many in each file as ``sizes`` says."""
    quoted = lambda value: '"' + value.replace('"', '""') + '"'
    for name, columns, rows in tables:
        os.makedirs(f"{folder}/{name}")
        start = 0
        for i, size in enumerate([*sizes, len(rows)]):
            part = rows[start : start + size]
            start += size
            lines = [",".join(columns), *(",".join(map(quoted, row)) for row in part)]
            with open(f"{folder}/{name}/file-{i:02d}.csv", "w", encoding="utf-8", newline="") as file:
                file.write("\n".join(lines) + "\n")


def deliveries(extra=()):
    tables = []
    for name, columns in REQUIRED.items():
        rows = [[VALUES[(i + j) % len(VALUES)] if (i + j) % 5 else "" for j in range(len(columns))] for i in range(40)]
        tables.append((name, [c for c in columns if c not in extra], rows))
    return tables


@pytest.mark.parametrize("sizes", [[], [1, 0, 17], [5] * 7])
def test_numbers_do_not_depend_on_the_files(spark, out_dir, sizes):
    tables = deliveries()
    write_delivery(f"{out_dir}/in", tables, sizes)
    landed = land_deliveries(spark, f"{out_dir}/in", f"{out_dir}/out")
    for name, columns, rows in tables:
        got = landed[name].orderBy("record_no").select("record_no", *columns).collect()
        assert [tuple(r) for r in got] == [(i, *(value or None for value in row)) for i, row in enumerate(rows, 1)]


def test_a_missing_column_stops_before_writing(spark, out_dir):
    write_delivery(f"{out_dir}/in", deliveries(extra=("crew",)), [])
    with pytest.raises(MissingColumnsError, match="crew"):
        land_deliveries(spark, f"{out_dir}/in", f"{out_dir}/out")
    assert not os.path.exists(f"{out_dir}/out")


def test_tab_separated_round_trip(spark, out_dir):
    spec = schemas.BRIDGE_MOVIE_CAST
    rows = [(i, i + 1, value, None if i % 3 else i) for i, value in enumerate([*VALUES, "", None])]
    df = spark.createDataFrame(rows, spec.schema).repartition(3)
    assert export_tsv(df, f"{out_dir}/cast") == len(rows)
    assert sorted(tuple(r) for r in load_tsv(spark, f"{out_dir}/cast", spec).collect()) == sorted(rows)

    parts = [f"{out_dir}/cast/{name}" for name in os.listdir(f"{out_dir}/cast") if name.startswith("part-")]
    lines = [line for part in parts for line in open(part, encoding="utf-8", newline="").read().split("\n")[:-1]]
    assert lines.count("movie_id\tperson_id\tcharacter_name\tcast_order") == sum(os.path.getsize(part) > 0 for part in parts)
    assert '0\t1\tcomma, "quoted"\t0' in lines and "1\t2\ttwo\\nlines\t\\N" in lines and "3\t4\t\\\\N\t3" in lines

    assert export_tsv(df.where("false"), f"{out_dir}/none") == 0
    assert load_tsv(spark, f"{out_dir}/none", spec).count() == 0


def test_a_field_of_another_type_fails(spark, out_dir):
    spark.createDataFrame([("movie_id\tperson_id\tcharacter_name\tcast_order\nx\t1\ta\t2",)], "value string").write.text(f"{out_dir}/bad")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        load_tsv(spark, f"{out_dir}/bad", schemas.BRIDGE_MOVIE_CAST).collect()
