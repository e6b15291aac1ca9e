"""Pure-Python versions of some jobs, computed straight from the raw files for comparison."""

import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq

from tests import independent_html as ref

PLACEHOLDERS = {"rating": "No rating", "summary": "No summary", "text": "No content", "author": "Unknown Author"}
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
          "November", "December"]


def rows(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def distinct_by(items, key):
    seen, out = set(), []
    for r in items:
        if r[key] not in seen:
            seen.add(r[key])
            out.append(r)
    return out


def json_object(body):
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def as_int(v, bits=32):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def parse_date(text, layout):
    if not text:
        return None
    if layout == "legacy":
        m = re.fullmatch(r"(\d{1,2}) ([A-Za-z]+) (\d{4})", text)
        if not m or m.group(2).capitalize() not in MONTHS:
            return None
        day, month, year = int(m.group(1)), MONTHS.index(m.group(2).capitalize()) + 1, int(m.group(3))
    else:
        m = re.fullmatch(r"([A-Za-z]{3}) (\d{1,2}), (\d{4})", text)
        abbrev = [x[:3] for x in MONTHS]
        if not m or m.group(1).capitalize() not in abbrev:
            return None
        day, month, year = int(m.group(2)), abbrev.index(m.group(1).capitalize()) + 1, int(m.group(3))
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


def votes(label):
    if label is None:
        return 0
    try:
        if "K" in label:
            return int(float(label.replace("K", "").strip()) * 1000.0)
        if "M" in label:
            return int(float(label.replace("M", "").strip()) * 1000000.0)
        return int(label.strip()) if re.fullmatch(r"[+-]?\d+", label.strip()) else None
    except (ValueError, OverflowError):
        return None


def helpful(sentence):
    m = re.search(r"([0-9]+) out of ([0-9]+) found this helpful", sentence or "")
    return (int(m.group(1)), int(m.group(2)) - int(m.group(1))) if m else (0, 0)


def rating(text):
    t = text.strip()
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def reviews(folder):
    out = []
    for page in distinct_by(rows(folder, "review_pages"), "page_id"):
        _, _, blocks = ref.review_page(page["html"])
        for i, b in enumerate(blocks):
            f = {k: (b[k] if b[k] is not None else PLACEHOLDERS[k]) for k in PLACEHOLDERS}
            if b["layout"] == "modern":
                h, n = votes(b["up"]), votes(b["down"])
            else:
                h, n = helpful(b["sentence"])
            out.append({"imdb_id": page["imdb_id"], **f, "date": parse_date(b["date"], b["layout"]),
                        "helpful": h, "not_helpful": n, "fetch_id": page["fetch_id"],
                        "review_pos": 25 * (page["page_no"] - 1) + i + 1})
    return out


def current_reviews(folder):
    """Per review (all columns but the votes): the votes of its newest sighting and its number of fetches."""
    films, seen = film_map(folder), {}
    for r in reviews(folder):
        if r["imdb_id"] in films:
            key = (films[r["imdb_id"]], r["summary"], r["text"], rating(r["rating"]), r["author"], r["date"])
            seen.setdefault(key, []).append((-r["fetch_id"], r["review_pos"], r["helpful"], r["not_helpful"]))
    return {key: (*min(found, key=lambda f: f[:2])[2:], len({f[0] for f in found})) for key, found in seen.items()}


def film_details(folder):
    """Usable film details responses, in order of arrival."""
    found = []
    for r in sorted(distinct_by(rows(folder, "api_payloads"), "response_id"), key=lambda r: r["response_id"]):
        body = json_object(r["body"]) if r["endpoint"] == "movie" and r["status"] == 200 else None
        if body is not None and as_int(body.get("id")) is not None:
            found.append((r, body))
    return found


def genre_dashboard(folder):
    """Films, revenue, reviews and average rating for each genre and month, with None for all."""
    films, genres, names = {}, {}, {}
    for _, body in film_details(folder):
        films.setdefault(body["id"], body)
        genres.setdefault(body["id"], set()).update(g["id"] for g in body.get("genres") or [])
    for r in sorted(distinct_by(rows(folder, "api_payloads"), "response_id"), key=lambda r: r["response_id"]):
        if r["endpoint"] == "genres" and r["status"] == 200:
            for g in (json_object(r["body"]) or {}).get("genres") or []:
                names.setdefault(g["id"], g["name"])
    ratings = {}
    for key in current_reviews(folder):
        ratings.setdefault(key[0], []).append(key[3])
    cells = {(None, None): []}
    for film, body in films.items():
        day = body.get("release_date")
        months = [None] + ([dt.date.fromisoformat(day).replace(day=1)] if day else [])
        for genre in [None, *(g for g in genres[film] if names.get(g) is not None)]:
            for month in months:
                cells.setdefault((genre, month), []).append(film)
    out = {}
    for key, members in cells.items():
        given = [x for f in members for x in ratings.get(f, [])]
        rated = [x for x in given if x is not None]
        out[key] = (names.get(key[0]), len(members), float(sum(films[f].get("revenue") or 0 for f in members)), len(given),
                    sum(rated) / len(rated) if rated else None)
    return out


def film_map(folder):
    best = {}
    for r in distinct_by(rows(folder, "api_payloads"), "response_id"):
        if r["endpoint"] != "movie" or r["status"] != 200:
            continue
        body = json_object(r["body"])
        if body is None:
            continue
        imdb, mid = body.get("imdb_id"), as_int(body.get("id"))
        if not isinstance(imdb, str) or mid is None:
            continue
        if imdb not in best or r["response_id"] > best[imdb][0]:
            best[imdb] = (r["response_id"], mid)
    return {k: v[1] for k, v in best.items()}


def review_table(folder):
    films = film_map(folder)
    table = set()
    for r in reviews(folder):
        if r["imdb_id"] in films:
            table.add((films[r["imdb_id"]], r["summary"], r["text"], rating(r["rating"]), r["author"], r["date"],
                       None if r["helpful"] is None else float(r["helpful"]),
                       None if r["not_helpful"] is None else float(r["not_helpful"])))
    return table


def film_review_stats(folder):
    per = {}
    for row in review_table(folder):
        per.setdefault(row[0], []).append(row[3])
    out = {}
    for movie_id, ratings in per.items():
        rated = [x for x in ratings if x is not None]
        out[movie_id] = (len(ratings), len(rated), sum(rated) / len(rated) if rated else None)
    return out


def title_id(href):
    if href is None or "/title/" not in href:
        return None
    seg = href.split("/title/", 1)[1].split("/", 1)[0]
    return seg or None


def latest_usable(payloads, run_id, endpoint):
    """Latest usable response per request key of one run: key -> decoded body."""
    best = {}
    for r in payloads:
        if r["run_id"] != run_id or r["endpoint"] != endpoint or r["status"] != 200:
            continue
        body = json_object(r["body"])
        if body is None:
            continue
        if r["request_key"] not in best or r["response_id"] > best[r["request_key"]][0]:
            best[r["request_key"]] = (r["response_id"], body)
    return {k: v[1] for k, v in best.items()}


def ingest_counts(folder, run_id, listing_path):
    """Documents one run stages per collection, computed directly from the raw files."""
    payloads = distinct_by(rows(folder, "api_payloads"), "response_id")
    listed = set()
    for page in distinct_by(rows(folder, "listing_pages"), "page_id"):
        if page["run_id"] == run_id:
            for href, _ in ref.listing_page(page["html"], listing_path)[1]:
                if title_id(href):
                    listed.add(title_id(href))
    finds = latest_usable(payloads, run_id, "find")
    movies = latest_usable(payloads, run_id, "movie")
    credits = latest_usable(payloads, run_id, "credits")
    people = {}
    for r in payloads:
        body = json_object(r["body"]) if r["run_id"] == run_id and r["endpoint"] == "person" and r["status"] == 200 else None
        pid = as_int(body.get("id")) if body else None
        if pid is not None and (pid not in people or r["response_id"] > people[pid]):
            people[pid] = r["response_id"]
    staged = {}
    for imdb in listed:
        results = (finds.get(imdb) or {}).get("movie_results")
        first = results[0].get("id") if isinstance(results, list) and results and isinstance(results[0], dict) else None
        mid = as_int(first)
        if mid and str(mid) in movies:
            staged[imdb] = mid
    counts = dict.fromkeys(["movie_genres", "movie_details", "movie_reviews", "movie_actor_credits", "actor_details",
                            "movie_director_credits", "director_details"], 0)
    counts["movie_details"] = len(set(staged.values()))
    pages = [p for p in distinct_by(rows(folder, "review_pages"), "page_id") if p["run_id"] == run_id]
    for imdb in staged:
        fetches = [p["fetch_id"] for p in pages if p["imdb_id"] == imdb]
        if fetches:
            first_fetch = min(fetches)
            for p in pages:
                if p["fetch_id"] == first_fetch:
                    counts["movie_reviews"] += len(ref.review_page(p["html"])[2])
    for mid in set(staged.values()):
        body = credits.get(str(mid))
        if body is None:
            continue
        cast = [e for e in body.get("cast") or [] if isinstance(e, dict) and as_int(e.get("id")) is not None]
        crew = [e for e in body.get("crew") or [] if isinstance(e, dict) and e.get("job") == "Director"
                and as_int(e.get("id")) is not None]
        counts["movie_actor_credits"] += len(cast)
        counts["movie_director_credits"] += len(crew)
        counts["actor_details"] += sum(1 for e in cast if as_int(e["id"]) in people)
        counts["director_details"] += sum(1 for e in crew if as_int(e["id"]) in people)
    for r in payloads:
        if r["run_id"] == run_id and r["endpoint"] == "genres" and r["status"] == 200:
            body = json_object(r["body"])
            if body is not None and isinstance(body.get("genres"), list):
                counts["movie_genres"] += len(body["genres"])
    return counts


def _first_token_int(text, last=False):
    if text is None:
        return None
    parts = text.split()
    if not parts:
        return None
    tok = (parts[-1] if last else parts[0]).replace(",", "")
    return int(tok) if re.fullmatch(r"[+-]?\d+", tok) else None


def tracking(folder, listing_path):
    """Cohorts, cursor history and refresh counts of the completed weekly runs, straight from the files."""
    payloads = distinct_by(rows(folder, "api_payloads"), "response_id")
    entries = []
    for page in distinct_by(rows(folder, "listing_pages"), "page_id"):
        for pos, (href, _) in enumerate(ref.listing_page(page["html"], listing_path)[1], start=1):
            entries.append((page["page_id"], page["run_id"], pos, title_id(href)))
    listed = {e[3] for e in entries if e[3]}
    finds = {}
    for r in payloads:
        if r["endpoint"] == "find" and r["status"] == 200 and json_object(r["body"]) is not None:
            if r["request_key"] not in finds or r["response_id"] > finds[r["request_key"]][0]:
                finds[r["request_key"]] = (r["response_id"], json_object(r["body"]))
    resolved = {}
    for imdb in listed:
        if imdb in finds:
            res = finds[imdb][1].get("movie_results")
            first = res[0].get("id") if isinstance(res, list) and res and isinstance(res[0], dict) else None
            if as_int(first):
                resolved[imdb] = as_int(first)
    cohort_of_page = {}
    for page_id in {e[0] for e in entries}:
        q = sorted((e for e in entries if e[0] == page_id and e[2] <= 30 and e[3] in resolved), key=lambda e: e[2])
        cohort_of_page[page_id] = q[:10]
    runs = sorted((r for r in distinct_by(rows(folder, "flow_runs"), "run_id")
                   if r["flow"] == "weekly" and r["state"] == "COMPLETED"),
                  key=lambda r: (r["scheduled_for"], r["started_at"], r["run_id"]))
    cohorts = []
    for r in runs:
        films = [e[3] for pid, es in cohort_of_page.items() for e in es if e[1] == r["run_id"]]
        cohorts.append(films)
    pages = distinct_by(rows(folder, "review_pages"), "page_id")
    fetch = {}
    for p in pages:
        f = fetch.setdefault(p["fetch_id"], {"imdb": p["imdb_id"], "run": p["run_id"], "total": 0, "reviews": []})
        modern, legacy, blocks = ref.review_page(p["html"])
        if p["page_no"] == 1:
            f["imdb"] = p["imdb_id"]
            t = _first_token_int(modern)
            f["total"] = t if t is not None else (_first_token_int(legacy) or 0)
        for i, b in enumerate(blocks, start=1):
            h, n = (votes(b["up"]), votes(b["down"])) if b["layout"] == "modern" else helpful(b["sentence"])
            f["reviews"].append((25 * (p["page_no"] - 1) + i, (
                b["summary"] if b["summary"] is not None else "No summary",
                b["text"] if b["text"] is not None else "No content",
                b["rating"] if b["rating"] is not None else "No rating",
                b["author"] if b["author"] is not None else "Unknown Author",
                parse_date(b["date"], b["layout"]), h, n)))
    for f in fetch.values():
        f["reviews"].sort()
        dated = [rv[1][4] for rv in f["reviews"] if rv[1][4] is not None]
        f["cursor"] = dated[0] if dated else None
    prev = {}
    by_film = {}
    for fid in sorted(fetch):
        by_film.setdefault(fetch[fid]["imdb"], []).append(fid)
    for fids in by_film.values():
        for a, b in zip([None] + fids[:-1], fids):
            prev[b] = a
    history, refresh = {}, {}
    for k, r in enumerate(runs):
        run_fetches = [fid for fid, f in fetch.items() if f["run"] == r["run_id"]]
        for imdb in cohorts[k]:
            mine = [fid for fid in run_fetches if fetch[fid]["imdb"] == imdb]
            last = max(mine) if mine else None
            history[(r["run_id"], imdb)] = (fetch[last]["total"], fetch[last]["cursor"]) if last else (0, None)
        if k == 0 or not cohorts[k - 1]:
            continue
        for imdb in set(cohorts[k - 1]):
            mine = [fid for fid in run_fetches if fetch[fid]["imdb"] == imdb]
            if not mine:
                continue
            f_id = min(mine)
            p_id = prev[f_id]
            seen = fetch[p_id]["total"] if p_id else 0
            cursor = fetch[p_id]["cursor"] if p_id else None
            total = fetch[f_id]["total"]
            if total <= seen:
                continue
            kept = {rv[1] for rv in fetch[f_id]["reviews"] if cursor is None or rv[0] <= total - seen}
            if kept:
                refresh[(r["run_id"], imdb, "old")] = len(kept)
        for imdb in set(cohorts[k]):
            mine = [fid for fid in run_fetches if fetch[fid]["imdb"] == imdb]
            if mine:
                kept = {rv[1] for rv in fetch[max(mine)]["reviews"]}
                if kept:
                    refresh[(r["run_id"], imdb, "new")] = len(kept)
    return history, refresh
