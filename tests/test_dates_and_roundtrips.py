"""Date typing, $date decoding, and lossless JSON and CSV round trips."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from reelcat import schemas
from reelcat.functions.dates import decode_ejson_date, parse_day_text
from reelcat.functions.text import normalize_title_text
from reelcat.operators.pairs import PAIR_COLUMNS
from reelcat.sources import csv_handover, snapshot
from tests import golden


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2023-07-19", dt.datetime(2023, 7, 19)),
        ("1905-02-28", dt.datetime(1905, 2, 28)),
        ("", None),
        ("2023-02-30", None),
        ("2023-7-9", None),
        (" 2023-07-19", None),
        ("2023-07-19T00:00:00Z", None),
        (None, None),
    ],
)
def test_parse_day_text(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_day_text(F.col("t")).alias("d")).first().d
    assert got == expected


@pytest.mark.parametrize(
    "raw,expected",
    [
        ('{"$date": 1689724800000}', dt.datetime(2023, 7, 19)),
        ('{"$date": "2023-07-19T00:00:00Z"}', dt.datetime(2023, 7, 19)),
        ('{"$date": "2023-07-19T00:00:00.000Z"}', dt.datetime(2023, 7, 19)),
        ('{"$date": {"$numberLong": "-304128000000"}}', dt.datetime(1960, 5, 13)),
        ('{"$date": -304128000000}', dt.datetime(1960, 5, 13)),
        ("2023-07-19", dt.datetime(2023, 7, 19)),
        ("", None),
        ("2023-02-30", None),
        (None, None),
    ],
)
def test_decode_ejson_date(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "t string").select(decode_ejson_date(F.col("t")).alias("d")).first().d
    assert got == expected


TRICKY_TEXT = ['say "hi", then\nleave', "  padded  ", "Amélie", "東京物語", "", None, "back\\slash", "\\N"]


def _store_rows(spark):
    base = golden.golden_store(spark).first().asDict(recursive=True)
    rows = []
    for i, text in enumerate(TRICKY_TEXT):
        r = dict(base)
        r.update(id=100 + i, title=text, overview=text, release_date=dt.datetime(1905, 1, 1) if i % 2 else None)
        r["cast"] = [{"known_for_department": "Acting", "original_name": text}] if i % 3 else []
        rows.append(r)
    return spark.createDataFrame(rows, schemas.STORE)


def test_snapshot_round_trip_is_lossless(spark, scratch):
    store = _store_rows(spark).withColumn("cast", F.when(F.size("cast") > 0, F.col("cast")))
    snapshot.export_snapshot(store, f"{scratch}/snap")
    lines = snapshot.read_snapshot_folder(spark, f"{scratch}/snap")
    first = json.loads(lines.first().line)
    assert set(first) == set(schemas.MOVIE_COLUMNS)
    assert first["created_at"] == {"$date": 1706745600000}
    back = snapshot.decode_documents(snapshot.parse_snapshot_text(lines))
    expected = store.select(*schemas.MOVIE_COLUMNS)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_snapshot_quarantines_cut_and_empty_lines(spark):
    good = json.dumps({"id": 1, "title": "A", "created_at": {"$date": 0}, "genre_ids": [1, 2]})
    lines = spark.createDataFrame([(1, good), (2, good[:20]), (3, ""), (4, "[1, 2]")], "line_id long, line string")
    parsed = snapshot.parse_snapshot_text(lines)
    assert sorted(r.line_id for r in parsed.where("bad_line").collect()) == [2, 3, 4]
    row = snapshot.decode_documents(parsed.where("NOT bad_line")).first()
    assert row.id == 1 and row.genre_ids == [1, 2] and row.created_at == dt.datetime(1970, 1, 1)


def test_snapshot_line_is_one_object_whatever_its_field_types(spark):
    good = ['{"id": 1, "vote_count": 12.5, "title": "A"}', ' {"id": 2} ', '{"id": "x", "title": "B"}', "{}"]
    bad = ['{"id": 3} {"id": 4}', '{"id": 3}, {"id": 4}', '{"id": 3}] x', '{"id": 3}} x', None]
    parsed = snapshot.parse_snapshot_text(spark.createDataFrame([(line,) for line in good + bad], "line string"))
    assert [r.bad_line for r in parsed.collect()] == [False] * len(good) + [True] * len(bad)
    rows = snapshot.decode_documents(parsed.where("NOT bad_line")).select("id", "vote_count", "title").collect()
    assert list(map(tuple, rows)) == [(1, None, "A"), (2, None, None), (None, None, "B"), (None, None, None)]


def test_csv_round_trip_is_lossless(spark, scratch):
    texts = [*TRICKY_TEXT, "\\N", "\\\\N", "\\", None]
    rows = [(i, t, "movie", None if i % 2 else "en", t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, schemas.PAIRS)
    csv_handover.write_csv(df.repartition(3), f"{scratch}/csv")
    back = csv_handover.read_csv(spark, f"{scratch}/csv", schemas.PAIRS)
    assert back.columns == PAIR_COLUMNS
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_normalized_titles():
    assert normalize_title_text("  The\nLast  LIGHTHOUSE ") == "the last lighthouse"
    assert normalize_title_text("Café") == normalize_title_text("Café")
    assert normalize_title_text("STRASSE") == normalize_title_text("straße")
    assert normalize_title_text(None) is None
    # Case folding takes this letter apart; the key is composed again
    assert normalize_title_text("\u0390") == normalize_title_text("\u0399\u0308\u0301") == "\u0390"


def test_snapshot_date_out_of_range_is_null(spark):
    lines = spark.createDataFrame([(1, '{"id": 1, "created_at": {"$date": 99999999999999999}}')], "line_id long, line string")
    assert snapshot.decode_documents(snapshot.parse_snapshot_text(lines)).first().created_at is None


def test_strict_day_parsing_fails_on_bad_text(spark):
    good = spark.createDataFrame([("2023-07-19",), (None,)], "t string")
    assert [r.d for r in good.select(parse_day_text(F.col("t"), strict=True).alias("d")).collect()] == [
        dt.datetime(2023, 7, 19),
        None,
    ]
    bad = spark.createDataFrame([("2023-02-30",)], "t string")
    with pytest.raises(Exception, match="not a yyyy-MM-dd day"):
        bad.select(parse_day_text(F.col("t"), strict=True)).collect()


def test_snappy_parquet_with_legacy_layout(spark, scratch):
    from reelcat.sources.parquet import write_snappy_parquet

    df = golden.golden_store(spark)
    write_snappy_parquet(df, f"{scratch}/p", legacy_format=True)
    assert spark.conf.get("spark.sql.parquet.writeLegacyFormat") == "false"
    assert spark.read.parquet(f"{scratch}/p").select(*schemas.STORE_COLUMNS).exceptAll(df).count() == 0


def test_json_landing_keeps_bad_lines_apart(spark, scratch):
    from reelcat.operators import listings
    from reelcat.sources import landing

    # Made-up landed lines: one good page, one cut off mid-document.
    good = {
        "feed": "f", "run_date": "2024-03-01", "request_page": 1, "landed_at": "2024-03-01T06:00:00Z",
        "page": 1, "results": [{"id": 7, "title": "Seven", "release_date": "2020-01-01"}],
    }
    path = f"{scratch}/landing"
    import os

    os.makedirs(path)
    with open(f"{path}/part-0.json", "w") as f:
        f.write(json.dumps(good) + "\n" + '{"feed": "f", "run_date": "2024-03-01", "results": [{"id"' + "\n")
    pages = landing.read_feed_pages(spark, path, fmt="json")
    rows = pages.collect()
    assert len(rows) == 2 and sum(r._corrupt_record is not None for r in rows) == 1
    got = listings.feed_listings(pages).collect()
    assert [(r.id, r.title, r.position) for r in got] == [(7, "Seven", 1)]
