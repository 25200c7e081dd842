"""Readers: column-oriented JSON listings read back exactly as written."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from stackframe.sources.listings import LISTINGS_SCHEMA, read_column_json, read_listing_feed


def _odd_rows() -> pd.DataFrame:
    """Made-up listings with nulls, empty lists, non-ASCII text and extreme prices."""
    return pd.DataFrame({
        "listing_id": [2**33 + 1, 2**33 + 2, 2**33 + 3],
        "bathrooms": [1.5, None, 0.0],
        "bedrooms": [0, 8, 2],
        "price": [0.0, 4_490_000.0, 43.0],
        "latitude": [0.0, 40.7, 40.8],
        "longitude": [0.0, -73.9, -74.0],
        "created": ["2016-04-01 00:00:00", "2016-06-30 23:59:59", "2016-05-05 12:00:00"],
        "description": [None, "Café <br /><br />  double  spaced", ""],
        "display_address": ["", "W 42nd St.", None],
        "street_address": ["  ", "1 W 42nd St", "no number"],
        "manager_id": ["a" * 32, "b" * 32, "a" * 32],
        "building_id": ["0", "c" * 32, "0"],
        "features": [[], ["Pre-War", "pre-war", "ELEVATOR"], None],
        "photos": [[], ["https://x/1.jpg", "https://x/1.jpg"], ["https://x/2.jpg"]],
        "interest_level": ["low", None, " High"],
        "ingested_at": [dt.datetime(2016, 4, 1, 1, 2, 3, 456789), dt.datetime(2016, 7, 1),
                        dt.datetime(2016, 5, 5, 12)],
    })


def _canon(pdf: pd.DataFrame) -> list[tuple]:
    def cell(v):
        if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
            return tuple(v)
        if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT:
            return None
        if isinstance(v, pd.Timestamp):
            return v.to_pydatetime()
        return v
    cols = [f.name for f in LISTINGS_SCHEMA.fields]
    return sorted((tuple(cell(r[c]) for c in cols) for _, r in pdf[cols].iterrows()), key=repr)


def test_column_json_round_trip(spark, sf_tiny, tmp_path):
    feed = read_listing_feed(spark, os.path.join(sf_tiny, "listings.parquet")).toPandas()
    feed = feed.drop_duplicates(subset=["listing_id", "ingested_at"]).reset_index(drop=True)
    rows = pd.concat([feed, _odd_rows()], ignore_index=True)
    # Two files, like a labelled and an unlabelled feed; the second has no label column.
    labelled = rows[rows["interest_level"].notna()]
    unlabelled = rows[rows["interest_level"].isna()].drop(columns=["interest_level"])
    for name, part in (("train.json", labelled), ("test.json", unlabelled)):
        part.reset_index(drop=True).to_json(tmp_path / name, date_format="iso", date_unit="us")
    back = read_column_json(spark, str(tmp_path)).toPandas()
    assert list(back.columns) == [f.name for f in LISTINGS_SCHEMA.fields]
    assert _canon(back) == _canon(rows)


def test_feed_files_with_broken_ones(spark, tmp_path):
    """Made-up files: two versions of a listing, a row without an id, an unknown label, and broken texts."""
    from stackframe.sources.listings import write_feed_files

    day = dt.datetime(2016, 5, 1)
    good = '{"price":{"7":10,"x":5.5,"y":3,"z":1},"listing_id":{"x":1,"7":2,"z":4},"features":{"x":["a \\"b\\"","c\\u00e9"]},"interest_level":{"7":"low","z":"Low"}}'
    later = '{"listing_id":{"x":1},"bedrooms":{"x":2.0},"interest_level":{"x":"high"}, "unknown":{"x":{}}}'
    files = spark.createDataFrame([
        ("a.json", day, good), ("a.json", day, good), ("b.json", day + dt.timedelta(1), later), ("c.json", day, good[:-1]),
        ("d.json", day, good + " x"), ("e.json", day, good + "," + good), ("f.json", day, ""), ("g.json", day, None), ("h.json", day, "{}")],
        "file_name string, delivered_at timestamp_ntz, content string")
    report = write_feed_files(files, str(tmp_path))
    assert report == {"files": 9, "broken_files": 5, "read": 4, "dropped": 1, "quarantined": 1, "written": 2}
    rows = {r.listing_id: r for r in spark.read.parquet(f"{tmp_path}/current").collect()}
    assert (rows[1].label, rows[1].bedrooms, rows[1].price, rows[1].features) == (2, 2, None, [])
    assert (rows[2].label, rows[2].price, rows[2].split) == (0, 10.0, "train")
    assert {r.file_name for r in spark.read.parquet(f"{tmp_path}/broken_files").collect()} == {f"{c}.json" for c in "cdefg"}


def test_side_csv_lines(spark):
    """Made-up lines: either order of columns, both line ends, repeated and unreadable values."""
    from stackframe.sources.side_tables import image_times_from_csv, unreadable_csv_lines

    files = spark.createDataFrame([("a.csv", "Listing_Id,time_stamp\n1,20\n1,20\n2,NA\n3,7\n"), ("b.csv", "time_stamp,Listing_Id\r\n10,1\r\n,4\r\n5,x"),
                                   ("c.csv", "Listing_Id,time_stamp"), ("d.csv", ""), ("e.csv", None)], "file_name string, content string")
    assert {tuple(r) for r in image_times_from_csv(files).collect()} == {(1, 10), (3, 7)}
    assert {tuple(r) for r in unreadable_csv_lines(files).collect()} == {("a.csv", "2,NA"), ("b.csv", ",4"), ("b.csv", "5,x")}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_side_csv_matches_reference_sql(spark, sf_small, tables):
    from stackframe.plans.listing_jobs import image_times_from_files
    from stackframe.sources.side_tables import IMAGE_TIMES_FROM_CSV_SQL
    from tests.compare import assert_same

    folder = os.path.join(os.path.dirname(sf_small.rstrip("/")), tables)
    assert assert_same(image_times_from_files(spark, folder), IMAGE_TIMES_FROM_CSV_SQL, folder, ["listing_id"]) > 0
