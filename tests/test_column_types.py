"""Types inferred for the columns of a delimited export. All lines are made up for the test."""

from millrace.jobs.__main__ import main
from millrace.plans import licences
from millrace.sources.schemas import load_schema


def test_narrowest_type_missing_and_distinct_values(spark):
    header = 'code;"big; id";share;name;empty'
    lines = [header, '007;3000000000;1.5;"a ""b""";', "-7;1;2;;\r", "007;1;2", header, '7;;1;x;;beyond']
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, value string")
    got = [tuple(row) for row in licences.licence_column_types(df).orderBy("position").collect()]
    assert got == [(0, "code", "integer", 0, 3), (1, "big; id", "long", 1, 2), (2, "share", "double", 0, 3),
                   (3, "name", "string", 2, 2), (4, "empty", "string", 4, 0)]


def test_header_alone_gives_columns_without_values(spark):
    df = spark.createDataFrame([(0, "a;b")], "line_id long, value string")
    assert [tuple(r) for r in licences.licence_column_types(df).orderBy("position").collect()] == [
        (0, "a", "string", 0, 0), (1, "b", "string", 0, 0)]


def test_changed_columns_are_reported(spark, scratch, caplog):
    """The first export sets the schema; in the second, a count became text and a column vanished."""
    paths = [f"{scratch}/{name}" for name in ("first.csv", "second.csv", "schema", "one", "two")]
    for path, text in zip(paths, ("code;total;name\n1;20;a\n", "code;total\n1;NC\n")):
        with open(path, "w", encoding="utf-8") as out:
            out.write(text)
    for source, target in ((paths[0], paths[3]), (paths[1], paths[4])):
        assert not caplog.records or target == paths[4]
        caplog.clear()
        with caplog.at_level("WARNING", "millrace.jobs"):
            main(["licence-table", "--input", source, "--schema", paths[2], "--output", target])
    assert {r.getMessage() for r in caplog.records} == {"column total changed from int to string", "column name changed from string to None"}
    assert spark.read.parquet(paths[3]).collect()[0].total == 20


def test_drift_job_names_unexpected_values(spark, scratch):
    lines = ["a;b", "1;x", "2;", "a;b", "1.5;y", "3;z;beyond", ";"]
    with open(f"{scratch}/lines.txt", "w", encoding="utf-8") as out:
        out.write("\n".join(lines))
    main(["licence-drift", "--input", f"{scratch}/lines.txt", "--input-format", "text", "--schema", f"{scratch}/schema",
          "--output", f"{scratch}/drift"])
    got = sorted((tuple(r) for r in spark.read.parquet(f"{scratch}/drift").collect()))
    assert got == [(0, 0, "a", "integer", "integer", 0), (0, 1, "b", "string", "string", 0),
                   (3, 0, "a", "double", "integer", 1), (3, 1, "b", "string", "string", 0)]
    assert load_schema(spark, f"{scratch}/schema").simpleString() == "struct<a:int,b:string>"
    small = spark.createDataFrame(list(enumerate(lines)), "line_id long, value string")
    assert sorted(map(tuple, licences.licence_export_drift(small, slice_lines=2).collect())) == got
