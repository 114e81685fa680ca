"""A hand-sized landing built for the tests. All movies, names and values are made up.

One run (feed ``trending/movie/week``, 2024-03-01) of four pages: page 3 failed,
so page 4 is after the stop. Before the run the store holds id 5 "Delta".
"""

import datetime as dt

from pyspark.sql import SparkSession

from reelcat import schemas

FEED = "trending/movie/week"
DAY = dt.date(2024, 3, 1)
LANDED = dt.datetime(2024, 3, 1, 6, 0, 0)


def movie(id_, title, lang, release, genres=(28,), popularity=1.0, vote_count=10, vote_average=5.0):
    return {
        "adult": False,
        "backdrop_path": f"/b{id_}.jpg",
        "genre_ids": list(genres),
        "id": id_,
        "media_type": "movie",
        "original_language": lang,
        "original_title": title,
        "overview": "made up",
        "popularity": popularity,
        "poster_path": f"/p{id_}.jpg",
        "release_date": release,
        "title": title,
        "video": False,
        "vote_average": vote_average,
        "vote_count": vote_count,
    }


def page(request_page, results, success=None, landed=LANDED, corrupt=None, feed=FEED, day=DAY):
    return {
        "feed": feed,
        "run_date": day,
        "request_page": request_page,
        "landed_at": landed,
        "success": success,
        "status_code": None if success is not False else 34,
        "status_message": None if success is not False else "The resource could not be found.",
        "page": request_page if results is not None else None,
        "total_pages": 4,
        "total_results": 80,
        "results": results,
        "_corrupt_record": corrupt,
    }


def person(name, pid, dept="Acting"):
    return {
        "adult": False,
        "gender": 1,
        "id": pid,
        "known_for_department": dept,
        "name": name,
        "original_name": name,
        "popularity": 1.0,
        "cast_id": 1,
        "character": "Someone",
        "credit_id": f"c{pid}",
        "order": 0,
    }


def crew_member(name, pid, job):
    return {
        "adult": False,
        "gender": 2,
        "id": pid,
        "known_for_department": "Directing",
        "name": name,
        "original_name": name,
        "popularity": 1.0,
        "credit_id": f"k{pid}",
        "department": "Directing",
        "job": job,
    }


def credits_row(id_, cast, crew=None, landed=LANDED, feed=FEED, day=DAY, success=None):
    return {
        "feed": feed,
        "run_date": day,
        "landed_at": landed,
        "id": id_,
        "cast": cast,
        "crew": crew if crew is not None else [],
        "success": success,
        "status_code": None,
        "status_message": None,
    }


ALPHA = movie(1, "Alpha", "en", "2023-07-19")
BETA = movie(2, "Beta", "es", "")
GAMMA = movie(3, "Gamma", "fr", "1960-05-13")
ALPHA_REMAKE = movie(4, "Alpha", "ja", None)
DELTA = movie(5, "Delta", "en", "2020-01-01")
ZETA = movie(6, "Zeta", "en", "2021-01-01")


def golden_pages(spark: SparkSession):
    rows = [
        page(1, [ALPHA, BETA, GAMMA]),
        page(1, [ALPHA, BETA, GAMMA], landed=LANDED + dt.timedelta(hours=1)),  # landed twice
        page(2, [ALPHA, ALPHA_REMAKE, DELTA], success=True),
        page(3, None, success=False),
        page(4, [ZETA]),
        page(5, None, corrupt='{"page": 5, "results": [{"id": 7'),
    ]
    return spark.createDataFrame(rows, schemas.PAGE)


def golden_credits(spark: SparkSession):
    ana, bo, cy, di, ed = (person(n, i) for n, i in [("Ana", 11), ("Bo", 12), ("Cy", 13), ("Di", 14), ("Ed", 15)])
    rows = [
        credits_row(1, [ana, bo, ana], [crew_member("Ana", 11, "Director")]),
        credits_row(2, []),
        credits_row(3, [bo]),
        credits_row(4, [ana, di]),
        credits_row(5, [ed]),
        credits_row(None, None, None, success=False),
    ]
    return spark.createDataFrame(rows, schemas.CREDITS)


def golden_store(spark: SparkSession):
    row = {
        "id": 5,
        "adult": False,
        "backdrop_path": "/b5.jpg",
        "cast": [{"known_for_department": "Acting", "original_name": "Cy"}],
        "crew": None,
        "created_at": dt.datetime(2024, 2, 1),
        "genre_ids": [28],
        "media_type": "movie",
        "original_language": "en",
        "original_title": "Delta",
        "overview": "made up",
        "popularity": 3.0,
        "poster_path": "/p5.jpg",
        "release_date": dt.datetime(2020, 1, 1),
        "title": "Delta",
        "video": False,
        "vote_average": 6.0,
        "vote_count": 20,
        "ingest_date": dt.date(2024, 2, 1),
    }
    return spark.createDataFrame([row], schemas.STORE)
