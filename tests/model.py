"""A sequential model of the store rules: replays the logs one row at a time.

Used as the brute-force check of the distributed jobs.
"""

import pyarrow.parquet as pq

UPSERT_TYPES = {"PROMO_ACTIVATED", "PROMO_UPDATED"}
REMOVE_TYPES = {"PROMO_ENDED", "PROMO_DELETED"}


def read_rows(path):
    rows = pq.read_table(path).to_pylist()
    seen, out = set(), []
    for r in rows:
        pos = (r["partition"], r["offset"])
        if pos not in seen:
            seen.add(pos)
            out.append(r)
    return out


def _ts(r):
    return r["timestamp"]


def classify(r):
    p, et = r["payload"], r["eventType"]
    if p is None or p.get("bookId") is None or et is None:
        return "skip"
    if et in UPSERT_TYPES:
        if p.get("promoId") is None or p.get("promoValue") is None:
            return "skip"
        return "upsert"
    if et in REMOVE_TYPES:
        return "remove"
    return "ignore"


def replay(promo_rows, book_rows, seeds=None, on_change=None):
    """Returns ({(partition, offset): list of (id, value)} for book rows, final store dict)."""
    log = [(_ts(r), 0, r["partition"], r["offset"], "p", r) for r in promo_rows]
    log += [(_ts(r), 1, r["partition"], r["offset"], "b", r) for r in book_rows
            if r["payload"] is not None and r["payload"].get("bookId") is not None]
    log.sort(key=lambda x: x[:4])
    store = {k: list(v) for k, v in (seeds or {}).items()}
    out = {}
    for _, _, part, off, kind, r in log:
        if kind == "b":
            out[(part, off)] = list(store.get(r["payload"]["bookId"].lower(), []))
            continue
        action = classify(r)
        if action == "skip":
            continue
        book = r["payload"]["bookId"].lower()
        lst = store.setdefault(book, [])
        before = list(lst)
        pid = r["payload"].get("promoId")
        pid = pid.lower() if pid is not None else None
        if action in ("upsert", "remove") and pid is not None:
            lst[:] = [e for e in lst if e[0] != pid]
        if action == "upsert":
            lst.append((pid, r["payload"]["promoValue"]))
        if on_change is not None:
            on_change(r, action, book, before, list(lst))
    return out, store


def discount(lst):
    vals = [v for _, v in lst if v is not None]
    return max(vals) if vals else 0
