"""Tests for reading and writing files. All file contents are synthetic, and some are intentionally malformed."""

import json
import random

import pandas as pd
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.types import StructType

from tabkiln.primitives.batches import local_table
from tabkiln.sources import ranges
from tabkiln.sources.files import export_table, read_table, store_table, write_table
from tabkiln.sources.metric_files import read_metrics, write_metrics
from tabkiln.sources.uploads import load_folder
from tests.support import get_executed_plan

SCHEMA = StructType().add("id", "long").add("the age", "integer").add("note", "string")


@pytest.fixture(params=["whole files", "split files"])
def any_file_size(request, monkeypatch):
    """Run a test once with the default settings and once with every file split into many byte ranges."""
    if request.param == "split files":
        monkeypatch.setattr(
            ranges, "RANGE_BYTES", 50_000 if "large_file" in request.node.name else 23
        )
        monkeypatch.setattr(ranges, "RANGES_PER_TASK", 1000)


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def write_files(directory, files):
    for name, content in files.items():
        (directory / name).parent.mkdir(exist_ok=True)
        (directory / name).write_bytes(content.encode())


def test_csv_schema_inference_uses_all_rows_and_recognises_null_tokens(
    spark, tmp_path, any_file_size
):
    write_files(
        tmp_path, {"t.CSV": 'n,x,flag,s,none\n1,1,True,"a,\nb",NA\nN/A,2.5e1,,007x,\n'}
    )
    df = read_table(spark, str(tmp_path / "t.CSV"))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "double",
    ]
    assert collect_sorted_rows(df) == [
        (1, 1.0, True, "a,\nb", None),
        (None, 25.0, None, "007x", None),
    ]


@pytest.mark.parametrize(
    "content",
    ['{"a": 1}\n{"a": 2}\n', '[{"a": 1}, {"a": 2}]', '[\n {"a": 1},\n {"a": 2}\n]'],
)
def test_reads_json_lines_and_json_arrays(spark, tmp_path, content):
    write_files(tmp_path, {"t.json": content})
    assert collect_sorted_rows(read_table(spark, str(tmp_path / "t.json"))) == [
        (1,),
        (2,),
    ]


def test_csv_quoting_only_begins_at_field_start(spark, tmp_path, any_file_size):
    content = '\ufeffid,"the, item"\r\n1,27" monitor\n2,"a ""b""\n\n3,c,""\n"\n\n4,plain\r\n5,24" and\r6,"""\n"""'
    write_files(tmp_path, {"t.csv": content})
    df = read_table(spark, str(tmp_path / "t.csv"))
    expected = pd.read_csv(tmp_path / "t.csv")
    assert df.columns == list(expected) and collect_sorted_rows(df) == list(
        expected.itertuples(index=False)
    )
    assert "Exchange" not in get_executed_plan(df).partition("MapInArrow")[0]


@pytest.mark.parametrize(
    ("content", "reason"),
    [
        ("b,a\n1,x\n", "another header"),
        ("a,b\n1,x,EXTRA\n", "too many fields"),
        ('a,b\n1,"x\n2,y\n', "never closed"),
    ],
)
def test_malformed_csv_raises_instead_of_truncating(
    spark, tmp_path, any_file_size, content, reason
):
    write_files(
        tmp_path,
        {"t.csv/1.csv": "a,b\n" + "1,x\n" * 20, "t.csv/2.csv": content + "3,z\n" * 20},
    )
    with pytest.raises(SparkRuntimeException, match=f"2.csv: .*{reason}"):
        read_table(spark, str(tmp_path / "t.csv"))


def test_compressed_csv(spark, tmp_path, any_file_size):
    pd.DataFrame({"a": range(50), "b": "x\ny"}).to_csv(
        tmp_path / "t.csv.gz", index=False
    )
    assert set(
        collect_sorted_rows(read_table(spark, str(tmp_path / "t.csv.gz"), "csv"))
    ) == {(a, "x\ny") for a in range(50)}


def test_metrics_round_trip_preserves_names_and_values(spark, tmp_path):
    metrics = local_table(
        spark,
        [("x.1", 0.1 + 0.2), ("x.1", None), ("y", 1 / 3)],
        "metrics_name string, f1 double",
    )
    write_metrics(metrics, str(tmp_path))
    assert json.loads((tmp_path / "y.json").read_text()) == [{"f1": 1 / 3}]
    write_files(tmp_path, {"a b+c.json": '{\n"f1": 0.5\n}', "notes.txt": "x"})
    assert collect_sorted_rows(read_metrics(spark, str(tmp_path))) == [
        ("a b+c", 0.5),
        *collect_sorted_rows(metrics),
    ]
    (tmp_path / "empty").mkdir()
    for name in ("empty", "absent"):
        assert read_metrics(spark, str(tmp_path / name)).collect() == []


def test_missing_paths_and_unsupported_formats_raise(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path / "absent.csv"))
    with pytest.raises(FileNotFoundError):
        load_folder(spark, str(tmp_path / "absent"), SCHEMA)
    with pytest.raises(ValueError, match="Unsupported file format 'txt'"):
        read_table(spark, str(tmp_path / "t.txt"))
    with pytest.raises(ValueError, match="Unsupported file format 'excel'"):
        export_table(spark.range(1), str(tmp_path), ["csv", "excel"])


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_round_trip_preserves_arbitrary_strings(
    spark, tmp_path, any_file_size, file_format
):
    rng, alphabet = random.Random(0), " \t\r\n\",\\#'a\x00\x85\u2028\ufeff\U0001f4b3"
    strings = ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(6000)]
    df = local_table(spark, zip(strings[::2], strings[1::2]), "a string, b string")
    assert collect_sorted_rows(
        store_table(df, str(tmp_path / "t"), file_format)
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize(
    "schema", [None, StructType().add("a", "string").add("b", "string")]
)
def test_csv_field_preserves_leading_bom_character(spark, tmp_path, schema):
    write_files(tmp_path, {"t.csv": 'a,b\n\ufeff27" screen,"x,y"\n\ufeff,z\n'})
    df = read_table(spark, str(tmp_path / "t.csv"), schema=schema)
    assert set(collect_sorted_rows(df)) == {
        ('\ufeff27" screen', "x,y"),
        ("\ufeff", "z"),
    }


def test_export_layout_and_rerun(spark, tmp_path):
    df = local_table(spark, [(1, None)], "id int, note string")
    export_table(df.union(df), str(tmp_path), ["CSV", "Json"])
    assert collect_sorted_rows(export_table(df, str(tmp_path), ["CSV", "Json"])) == [
        ("csv", 1, None),
        ("json", 1, None),
    ]
    assert [path.read_text() for path in tmp_path.glob("csv/*.csv")] == [
        "id,note\n1,\n"
    ]
    assert [json.loads(path.read_text()) for path in tmp_path.glob("json/*.json")] == [
        {"id": 1, "note": None}
    ]


def test_write_table_does_not_overwrite_by_default(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(1), str(tmp_path))


def test_load_folder_reads_mixed_formats_and_rejects_invalid_input(
    spark, tmp_path, any_file_size
):
    files = {
        "a b+c.CSV": 'id,the age,note\n1,30," x\\"\n2,NA\n3,thirty,x\n4,30,x,\n',
        "deep/lines.json": '[1]\n{"id": 5, "more": 1}\n{"id": 6, "the age": "old"}\n{"id": 7, "no\n',
        "array [1].json": ' [\n  {"id": 8, "note": "NA"},\n  {"id": 9.5},\n  3\n]\n',
        "none.json": "[]",
        "old.csv.bak": "id\n1\n",
        "README": "nothing",
    }
    write_files(tmp_path, files)
    pd.DataFrame({"the age": [41.0, 41.5, None], "id": [10, 11, 12]}).to_parquet(
        tmp_path / "t.parquet"
    )
    uploads = load_folder(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_rows(uploads.rows) == [
        ("a b+c.CSV", 1, 30, " x\\"),
        ("a b+c.CSV", 2, None, None),
        ("array [1].json", 8, None, "NA"),
        ("lines.json", 5, None, None),
        ("t.parquet", 10, 41, None),
        ("t.parquet", 12, None, None),
    ]
    assert collect_sorted_rows(uploads.rejected) == [
        ("a b+c.CSV", "too many fields", "4,30,x,"),
        ("a b+c.CSV", "value of the wrong type", "3,thirty,x"),
        ("array [1].json", "not a complete object", "3"),
        ("array [1].json", "value of the wrong type", '{"id": 9.5}'),
        ("lines.json", "not a complete object", "1"),
        ("lines.json", "not a complete object", '{"id": 7, "no'),
        ("lines.json", "value of the wrong type", '{"id": 6, "the age": "old"}'),
        ("t.parquet", "value of the wrong type", '{"the age": 41.5, "id": 11}'),
    ]
    assert collect_sorted_rows(uploads.unsupported) == [("README",), ("old.csv.bak",)]


def test_load_folder_does_not_silently_skip_files(spark, tmp_path):
    files = {
        "_march.csv": "id,the age,note\n1,30,x\n",
        "_late/.hidden.json": '{"id": 2}',
        "other.csv": "name,town\nx,y\n",
        "broken.parquet": "PAR1 and nothing more",
        "cut.json": '[{"id": 3}, {"id": 4, "no',
        "empty.csv": "",
        "_notes": "x",
    }
    write_files(tmp_path, files)
    uploads = load_folder(spark, str(tmp_path), SCHEMA)
    assert [row[:2] for row in collect_sorted_rows(uploads.rows)] == [
        (".hidden.json", 2),
        ("_march.csv", 1),
        ("cut.json", 3),
    ]
    assert [row[:2] for row in collect_sorted_rows(uploads.rejected)] == [
        ("broken.parquet", "unreadable file"),
        ("cut.json", "not a complete object"),
        ("empty.csv", "empty file"),
        ("other.csv", "another header"),
    ]
    assert collect_sorted_rows(uploads.unsupported) == [("_notes",)]


def test_json_array_in_large_file_is_read_element_by_element(
    spark, tmp_path, any_file_size
):
    records = [
        {"id": i, "note": '],\\"{' * (i % 50), "more": [{"a": [1, 2]}]}
        for i in range(20_000)
    ]
    write_files(tmp_path, {"t.json": json.dumps(records)})
    df = load_folder(spark, str(tmp_path), SCHEMA).rows
    assert dict(df.select("id", "note").collect()) == {
        record["id"]: record["note"] for record in records
    }


def test_csv_accepts_missing_fields_and_rejects_extra_fields_in_large_file(
    spark, tmp_path, any_file_size
):
    records = (
        f"{i},1" if i % 2 else f'{i},1,"a,\n{"b" * 200}",' for i in range(30_000)
    )
    write_files(tmp_path, {"t.csv": "\r\n".join(["id,the age,note", *records])})
    df = load_folder(spark, str(tmp_path), SCHEMA).rows
    assert collect_sorted_rows(df.groupBy(df.id % 2).count()) == [(1, 15_000)]


def test_empty_directory_returns_empty_dataframe(spark, tmp_path):
    uploads = load_folder(spark, str(tmp_path), SCHEMA)
    assert (
        uploads.rows.columns == ["file_name", *SCHEMA.names] and uploads.rows.isEmpty()
    )


def test_export_rerun_archives_previous_output(spark, tmp_path):
    export_table(spark.range(2), str(tmp_path), ["parquet"])
    (tmp_path / "parquet" / "_remarks.txt").write_text("mine")
    assert export_table(spark.range(5, 6), str(tmp_path), ["parquet"]).collect() == [
        ("parquet", 5)
    ]
    (archive_dir,) = (tmp_path / "_earlier").iterdir()
    assert sorted(spark.read.parquet(str(archive_dir)).collect()) == [(0,), (1,)]
    assert (archive_dir / "_remarks.txt").read_text() == "mine"
