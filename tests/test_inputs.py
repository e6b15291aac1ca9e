"""Jobs over single input tables against pure-Python versions on tables with nulls and repeated rows."""

import datetime as dt
from collections import Counter

import pytest

from reelhouse import schemas as S
from reelhouse.plans import build_jobs, extract_jobs, load_jobs, track_jobs
from tests import brute_force as bf
from tests import independent_html as ref


@pytest.fixture(scope="module")
def payloads(odd):
    return bf.distinct_by(bf.rows(odd, "api_payloads"), "response_id")


@pytest.fixture(scope="module")
def pages(odd):
    return bf.distinct_by(bf.rows(odd, "review_pages"), "page_id")


@pytest.fixture(scope="module")
def entries(odd):
    """Each listing page with its entries' site ids in order."""
    return [(p, [bf.title_id(href) for href, _ in ref.listing_page(p["html"], S.LISTING_TOTAL_PATH)[1]])
            for p in bf.distinct_by(bf.rows(odd, "listing_pages"), "page_id")]


def test_films_of_a_release_window(spark, odd, entries):
    first, last = dt.date(2024, 1, 1), dt.date(2024, 12, 28)
    found = Counter(i for p, ids in entries if first <= p["date_from"] and p["date_to"] <= last for i in set(ids) - {None})
    got = extract_jobs.scan_release_window(spark, odd, str(first), str(last)).collect()
    assert {r["imdb_id"]: r["listings"] for r in got} == dict(found) and found


def test_pages_of_the_latest_fetch(spark, odd, entries, pages):
    listed = {i for _, ids in entries for i in ids if i}
    latest = {}
    for p in pages:
        latest[p["imdb_id"]] = max(p["fetch_id"], latest.get(p["imdb_id"], 0))
    expected = sorted(p["page_id"] for p in pages if p["imdb_id"] in listed and p["fetch_id"] == latest[p["imdb_id"]])
    assert sorted(r["page_id"] for r in extract_jobs.scan_review_pages(spark, odd).collect()) == expected != []


def test_advertised_and_parsed_reviews(spark, odd, pages):
    expected = {}
    for p in sorted(pages, key=lambda p: -p["page_no"]):
        modern, legacy, blocks = ref.review_page(p["html"])
        parsed, total = expected.get(p["fetch_id"], (0, 0))
        if p["page_no"] == 1:
            total = next((n for n in map(bf._first_token_int, (modern, legacy)) if n is not None), 0)
        expected[p["fetch_id"]] = (parsed + len(blocks), total)
    got = extract_jobs.review_coverage(spark, odd).collect()
    assert {r["fetch_id"]: (r["parsed"], r["advertised"], r["gap"]) for r in got} == {f: (n, t, t - n) for f, (n, t) in expected.items()}


def test_unusable_inputs(spark, odd, entries, payloads):
    expected = {("listing", p["page_id"], n, "no_title_id") for p, ids in entries for n, i in enumerate(ids, 1) if i is None}
    for r in payloads:
        body = bf.json_object(r["body"])
        if r["status"] != 200:
            expected.add(("response", r["response_id"], None, "http_error"))
        elif body is None:
            expected.add(("response", r["response_id"], None, "bad_json"))
        elif r["endpoint"] == "find" and not ((body.get("movie_results") or [{}])[0] or {}).get("id"):
            expected.add(("response", r["response_id"], None, "unresolved"))
        elif r["endpoint"] == "credits":
            expected |= {("cast", r["response_id"], n, "no_person_id") for n, c in enumerate(body.get("cast") or [], 1) if c.get("id") is None}
    assert {tuple(r) for r in build_jobs.split_unusable_inputs(spark, odd).collect()} == expected


def test_rows_before_and_after_removing_repeats(spark, odd, payloads):
    films = bf.film_map(odd)
    before = {"review": sum(r["imdb_id"] in films for r in bf.reviews(odd)), "movie_genre": sum(
        g.get("id") is not None for _, body in bf.film_details(odd) for g in body.get("genres") or [])}
    got = {r["table_name"]: (r["input_rows"], r["output_rows"]) for r in build_jobs.distinct_rows(spark, odd).collect()}
    assert {t: got[t][0] for t in before} == before and got["review"][1] == len(bf.review_table(odd))
    assert got["movie_genre"][1] == len({(body["id"], g["id"]) for _, body in bf.film_details(odd) for g in body.get("genres") or [] if g.get("id") is not None})


def test_resolved_films_with_their_details(spark, odd, payloads):
    titles, credits = {}, {}
    for _, body in bf.film_details(odd):
        titles.setdefault(body["id"], body.get("title"))
    for r in sorted(payloads, key=lambda r: r["response_id"]):
        body = bf.json_object(r["body"]) if r["endpoint"] == "credits" and r["status"] == 200 else None
        if body is not None and body.get("id") is not None:
            credits[body["id"]] = (len(body.get("cast") or []), sum(c.get("job") == "Director" for c in body.get("crew") or []))
    reviews = Counter(r["imdb_id"] for r in bf.reviews(odd))
    films = {r["imdb_id"]: r["movie_id"] for r in track_jobs.resolve_movie_ids(spark, odd).collect()}
    expected = {(i, m, titles[m], reviews[i], *credits.get(m, (0, 0))) for i, m in films.items() if m in titles}
    assert {tuple(r) for r in track_jobs.enrich_movies(spark, odd).collect()} == expected != set()


def test_deleting_films_deletes_what_refers_to_them(spark, odd, tmp_path):
    tables = load_jobs.transformed_tables(spark, odd, str(tmp_path / "built"))
    doomed = tables["movie"].select("movie_id").orderBy("movie_id").limit(2)
    ids = {r["movie_id"] for r in doomed.collect()}
    got = load_jobs.cascade_delete_ids(tables, doomed, str(tmp_path / "left"))
    for r in got.collect():
        films = [x["movie_id"] for x in tables[r["table_name"]].select("movie_id").collect()]
        assert (r["removed"], r["remaining"]) == (sum(f in ids for f in films), sum(f not in ids for f in films))
    assert got.count() == 5
