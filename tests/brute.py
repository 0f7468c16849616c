"""Plain-Python restatement of the cleaning and counting rules.

Used only by the tests, as an independent check of the Spark jobs: it walks
the rows one by one with the standard library and no Spark.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

STRIP = re.compile("[-+.^!?:=;%,&()|\u00a9\u00ae\u2000-\u3300]")
KEPT = re.compile(r"[a-z]{3,}")
CREATED = re.compile(r"[A-Za-z]{3} ([A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4})")
TERMS = ("corona", "covid-19", "virus", "sars-cov-2")
DONATION = ("donated", "donate", "donation", "contribute")


def rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def decode(value):
    return None if value is None else value.decode("utf-8", "replace")


def parse(payload):
    """(corrupt, fields) for one payload."""
    if payload is None or payload.strip() == "":
        return True, None
    try:
        doc = json.loads(payload)
    except ValueError:
        return True, None
    if not isinstance(doc, dict):
        return True, None
    user = doc.get("user")
    if user is not None and not isinstance(user, dict):
        return True, None
    ident, account = doc.get("id"), (user or {}).get("id")
    return False, {
        "post_id": ident if isinstance(ident, int) else None,
        "created_at": doc.get("created_at"),
        "timestamp_ms": doc.get("timestamp_ms"),
        "text": doc.get("text"),
        "location": (user or {}).get("location"),
        "account": account if isinstance(account, int) else None,
    }


def day_of(fields):
    ca = fields["created_at"]
    if isinstance(ca, str):
        m = CREATED.fullmatch(ca)
        if m:
            try:
                t = dt.datetime.strptime(m.group(1), "%b %d %H:%M:%S %z %Y")
                return t.astimezone(dt.timezone.utc).date(), "created_at"
            except ValueError:
                pass
    ms = fields["timestamp_ms"]
    if isinstance(ms, str) and re.fullmatch(r"[0-9]+", ms) and int(ms) <= 253402300799999:
        return dt.date(1970, 1, 1) + dt.timedelta(days=int(ms) // 86_400_000), "timestamp_ms"
    return None, None


def candidate(location):
    if location is None:
        return None
    return location.rstrip(",").split(",")[-1].strip(" ")


def words_of(text, stops):
    tokens = STRIP.sub("", text).lower().split(" ")
    out = []
    for t in tokens:
        if KEPT.fullmatch(t) and t not in stops and t not in out:
            out.append(t)
    return out


def mentions(text):
    low = text.lower()
    for term in TERMS:
        for m in re.finditer(re.escape(term), low):
            before = text[m.start() - 1] if m.start() > 0 else ""
            after = text[m.end()] if m.end() < len(text) else ""
            if not (before.isalnum() or before == "_") and not (after.isalnum() or after == "_"):
                return True
    return False


class Feed:
    """Every tracked-topic record classified and cleaned."""

    def __init__(self, data_dir: str):
        self.countries = {r["country"] for r in rows(data_dir, "country_names") if r["country"] is not None}
        self.stops = {r["word"] for r in rows(data_dir, "stop_words") if r["word"] is not None}
        self.records = []
        for r in rows(data_dir, "post_feed"):
            if r["topic"] != "tracked_posts":
                continue
            payload = decode(r["value"])
            corrupt, f = parse(payload)
            rec = {"partition": r["partition"], "offset": r["offset"], "timestamp": r["timestamp"], "payload": payload, "corrupt": corrupt, "f": f}
            if corrupt:
                rec["reason"] = "bad_json"
            else:
                rec["day"], rec["source"] = day_of(f)
                loc = f["location"]
                if rec["day"] is None:
                    rec["reason"] = "bad_timestamp"
                elif isinstance(loc, str) and re.fullmatch(",+", loc):
                    rec["reason"] = "bad_location"
                elif f["text"] is None:
                    rec["reason"] = "missing_text"
                else:
                    rec["reason"] = None
                cand = candidate(loc)
                rec["candidate"] = cand
                rec["country"] = cand if cand in self.countries else None
                if rec["reason"] is None:
                    rec["words"] = words_of(f["text"], self.stops)
            self.records.append(rec)

    def accepted(self):
        return [r for r in self.records if r["reason"] is None]

    def located(self):
        return [r for r in self.accepted() if r["words"] and r["country"] is not None]

    def country_counts(self):
        return Counter(r["country"] for r in self.located())

    def country_day_counts(self):
        return Counter((r["country"], r["day"]) for r in self.located())

    def word_counts(self):
        return Counter(w for r in self.accepted() for w in r["words"])

    def country_word_counts(self):
        counts, first = Counter(), {}
        for r in self.located():
            for pos, w in enumerate(r["words"], 1):
                key = (r["country"], w)
                counts[key] += 1
                mark = (r["f"]["post_id"], pos)
                if key not in first or mark < first[key]:
                    first[key] = mark
        return {k: (c, *first[k]) for k, c in counts.items()}

    def keyword_mentions(self):
        out = Counter()
        for r in self.located():
            out[r["country"]] += sum(1 for w in DONATION if w in r["words"])
        return {k: v for k, v in out.items() if v > 0}

    def words_per_country(self, k=100):
        cw = self.country_word_counts()
        per = defaultdict(list)
        for (country, word), (_, pid, pos) in cw.items():
            per[country].append(((pid, pos, word), word))
        return {c: [w for _, w in sorted(v)[:k]] for c, v in per.items()}


def fold(docs, keys):
    out = defaultdict(int)
    for d in docs:
        out[tuple(d[k] for k in keys)] += d["count"]
    return dict(out)
