"""An exported snapshot compared with the store."""

import datetime as dt

import pytest

from reelcat import schemas
from reelcat.operators.reconcile import COMPARED, snapshot_differences
from reelcat.plans import jobs
from reelcat.sources import snapshot

STAMP = dt.datetime(2024, 1, 2)


def _movies(spark, *rows):
    names = schemas.MOVIE_COLUMNS
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], schemas.MOVIE)


def test_worked_cases(spark):
    member = {"known_for_department": None, "original_name": "Ann"}
    base = {"created_at": STAMP, "title": "Up", "popularity": 2.0, "cast": [member]}
    store = [
        {"id": 1, **base}, {"id": 2, **base}, {"id": 3, **base, "crew": []}, {"id": 4, **base, "genre_ids": [1, 2]},
        {"id": 5, **base}, {"id": 5, **base, "created_at": dt.datetime(2025, 1, 1), "title": "Later"}, {"id": 7, **base, "title": None, "overview": "Up"},
    ]
    documents = [
        {"id": 1, **base}, {"id": 3, **base, "genre_ids": []}, {"id": 4, **base, "genre_ids": [2, 1], "title": "up", "cast": None},
        {"id": 5, **base}, {"id": 5, **base, "created_at": None, "title": "A"}, {"id": 6, **base}, {"id": 7, **base, "overview": None}, {**base},
    ]
    found = snapshot_differences(_movies(spark, *documents), _movies(spark, *store))
    assert {row.id: (row.status, row.fields) for row in found.collect()} == {
        2: ("store_only", None), 6: ("snapshot_only", None), 4: ("differs", ["cast", "genre_ids", "title"]), 7: ("differs", ["overview", "title"])}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_comparing_all_rows_in_python(spark, data_root, folder):
    """Every pair of rows compared by value, on one machine."""
    tables = f"{data_root}/{folder}"
    lines = snapshot.parse_snapshot_text(spark.read.parquet(f"{tables}/snapshot_lines.parquet"))
    sides = []
    for rows in (spark.read.schema(schemas.STORE).parquet(f"{tables}/movie_store.parquet"), snapshot.decode_documents(lines.where("not bad_line"))):
        first = {}
        for row in rows.where("id is not null").select("id", *(f.name for f in COMPARED)).collect():
            key = [part for value in (row.created_at, row.title, row.popularity) for part in (value is None, value if value is not None else 0)]
            if row.id not in first or key < first[row.id][0]:
                first[row.id] = key, row
        sides.append({number: row for number, (_, row) in first.items()})
    store, exported = sides
    expected = {i: ("store_only", None) for i in store.keys() - exported.keys()} | {i: ("snapshot_only", None) for i in exported.keys() - store.keys()}
    for i in store.keys() & exported.keys():
        values = [[None if side[i][f.name] == [] else side[i][f.name] for f in COMPARED] for side in (store, exported)]
        if names := sorted(f.name for f, a, b in zip(COMPARED, *values, strict=True) if a != b):
            expected[i] = "differs", names
    assert {row.id: (row.status, row.fields) for row in jobs.snapshot_reconcile(spark, tables).collect()} == expected
