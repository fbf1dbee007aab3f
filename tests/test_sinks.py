"""Writers: read back what was written, overwrite versus append, one file when asked."""

import glob
import os

from pyspark.sql import functions as F

from millrace.sinks.files import read_single_csv, write_collection, write_lines, write_single_csv
from millrace.sources.files import read_csv_typed, read_lines, read_word_list

from tests.helpers import rows_of


def test_single_csv_round_trip(spark, scratch):
    # Made-up rows for the test, with blanks, quotes and a line break.
    rows = [(1, "Alder ", 10.5), (2, " semi;colon", None), (3, "", 2.0), (4, None, 1.0),
            (5, 'quote"inside', 3.0), (6, "line\nbreak", 4.0)]
    df = spark.createDataFrame(rows, "seller_id long, seller_name string, amount double")
    path = os.path.join(scratch, "out")
    write_single_csv(df, path, [F.col("seller_id").desc()])
    write_single_csv(df, path, [F.col("seller_id").desc()])
    assert len(glob.glob(os.path.join(path, "*.csv"))) == 1
    text = open(glob.glob(os.path.join(path, "*.csv"))[0], encoding="utf-8").read()
    assert text.startswith("seller_id;seller_name;amount\n")
    assert '3;"";2.0' in text and "4;;1.0" in text
    back = read_single_csv(spark, path, "seller_id long, seller_name string, amount double")
    assert [tuple(r) for r in back.collect()] == sorted(rows, reverse=True)


def test_header_names_and_leading_zeros(spark, scratch):
    df = spark.createDataFrame([("007", "Équitation", 40)], "code string, federation string, total long")
    path = os.path.join(scratch, "fed")
    write_single_csv(df, path, [F.col("total").desc()], header=["Code", "Fédération", "Total"])
    text = open(glob.glob(os.path.join(path, "*.csv"))[0], encoding="utf-8").read()
    assert text == "Code;Fédération;Total\n007;Équitation;40\n"


def test_typed_csv_reader_nulls_bad_cells(spark, scratch):
    # A made-up sales file for the test, with an unreadable amount.
    path = os.path.join(scratch, "sales.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("transaction_id,seller_id,seller_name,amount,date\n1,2,Birch,200.50,2026-01-01\n"
                "4,3,Cedar,oops,2026-01-02\n")
    df = read_csv_typed(spark, path, "transaction_id int, seller_id int, seller_name string, "
                                     "amount double, date date")
    assert [r.amount for r in df.collect()] == [200.5, None]


def test_write_lines_and_read_them_back_in_order(spark, scratch):
    df = spark.createDataFrame([("b", 2), ("a", 1), ("c", None)], "w string, n long")
    path = os.path.join(scratch, "lines")
    write_lines(df, path, order=[F.col("w")], single_file=True)
    assert len(glob.glob(os.path.join(path, "part-*"))) == 1
    back = read_lines(spark, path)
    assert [(r.line_id, r.value) for r in back.orderBy("line_id").collect()] == [
        (0, "a\t1"), (1, "b\t2"), (2, "c\t")]


def test_collection_overwrite_then_append(spark, scratch):
    df = spark.createDataFrame([(1, "x")], "id long, v string")
    path = os.path.join(scratch, "docs")
    write_collection(df, "json", path=path)
    write_collection(df, "json", path=path)
    assert spark.read.schema("id long, v string").json(path).count() == 1
    write_collection(df, "json", mode="append", path=path)
    assert spark.read.schema("id long, v string").json(path).count() == 2


def test_word_list_reader(spark, scratch):
    path = os.path.join(scratch, "stops.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write('["the", "a","I","i", "\\u00e0", "a"]\n')
    df = read_word_list(spark, path, fmt="text")
    assert sorted(r.word for r in df.collect()) == ["I", "a", "i", "the", "à"]


def test_rows_helper_is_stable(spark):
    df = spark.createDataFrame([(1.0000000001,)], "x double")
    assert rows_of(df) == [(1.0,)]


def test_read_lines_numbers_across_files_and_splits(spark, scratch):
    folder = os.path.join(scratch, "text")
    os.makedirs(folder)
    expected = []
    for name in ("a.txt", "b.txt"):
        lines = [f"{name} line {i:05d}" for i in range(3000)]
        expected += lines
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        df = read_lines(spark, folder)
        assert df.rdd.getNumPartitions() > 4
        got = [(r.line_id, r.value) for r in df.orderBy("line_id").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == list(enumerate(expected))
