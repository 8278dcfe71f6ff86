import datetime as dt
import os
import tempfile

from bramble.sources.csv import load_cars, read_csv_table, write_csv_table
from bramble.sources.schemas import CAR_COLUMNS, REVIEW_COLUMNS, REVIEWS
from bramble.sources.tables import read_table
from tests.oracle import normalise


def test_reviews_round_trip_through_csv(spark, odd_dir):
    reviews = read_table(spark, odd_dir, "reviews")
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "reviews")
    write_csv_table(reviews, folder)
    back = read_csv_table(spark, folder, REVIEWS, null_markers=["\\N"])
    assert back.where("reason is not null").count() == 0
    assert normalise([tuple(r) for r in back.select(*REVIEW_COLUMNS).collect()]) == normalise([tuple(r) for r in reviews.collect()])


# Made-up records: line breaks, quotes and edge spaces in fields, null markers in number and text columns,
# rows that break off or have a field too many, and text where a number belongs.
GOOD = [
    '1,B001,A1,"Ann ""the cook""",1,2,5,1300000000,Good,"line one\nline ""two""\r\n\n",2012-01-01 00:00:00.000001',
    '2,B002,A2,N/A,0,NaN,1,"NULL",,plain \\ " ,2012-01-02 00:00:00',
    '3,"B003","A3"," na ","-1.#IND",0,#N/A,1300000000,"","a, ""b"",\n1,2",n/a',
]
BAD = ['4,B004,A4,"cut,\noff",0,0,5', '5,B005,A5,x,0,0,5,1300000000,s,t,2012-01-02 00:00:00,more', '6,B006,A6,x,many,0,5,1300000000,s,t,N/A',
       '7', '8,B008,A8,x,1.5,0,5,1300000000,s,"t",N/A']


def test_bad_records_are_set_apart_with_their_text(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "r.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join([",".join(REVIEW_COLUMNS), *GOOD, *BAD]) + "\n")
    read = read_csv_table(spark, path, REVIEWS).collect()
    rows = sorted(tuple(r)[:11] for r in read if r["reason"] is None)
    first = dt.datetime(2012, 1, 1, 0, 0, 0, 1)
    assert rows == [
        (1, "B001", "A1", 'Ann "the cook"', 1, 2, 5, 1300000000, "Good", 'line one\nline "two"\r\n\n', first),
        (2, "B002", "A2", None, 0, None, 1, None, None, 'plain \\ " ', dt.datetime(2012, 1, 2)),
        (3, "B003", "A3", " na ", None, 0, None, 1300000000, None, 'a, "b",\n1,2', None)]
    bad = {r["record"].strip("\n"): r["reason"] for r in read if r["reason"] is not None}
    fields, number = "missing or surplus fields", "HelpfulnessNumerator is not of type bigint"
    assert bad == dict(zip(BAD, [fields, fields, number, fields, number]))


def test_stored_cars_equal_the_listing(spark, sf_tiny):
    cars = read_table(spark, sf_tiny, "cars")
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "cars")
    cars.write.option("header", "true").option("nullValue", "N/A").csv(folder)
    loaded = load_cars(spark, folder)
    assert loaded.columns == CAR_COLUMNS
    assert normalise([tuple(r) for r in loaded.collect()]) == normalise([tuple(r) for r in cars.collect()])
