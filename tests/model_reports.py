"""Plain-Python versions of the audit reports, computed from a ``Model``."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import timedelta

from tests.model import CT, TX, Model, is_int, parse_date, placeholder


def tag_accounts(m: Model):
    return [(x["response_id"], x["poll_id"], x["character_id"], x["endpoint"], x["request_no"],
             m.accounts[x["character_id"]]) for x in m.exchanges if x["character_id"] in m.accounts]


def scan_items(m: Model):
    out = []
    for x in m.kept:
        if x["endpoint"] == "contract_items" and x["_label"] == "ok":
            for pos, rec in enumerate(x["_items"]):
                out.append(((x["response_id"], pos), x["contract_id"], rec))
    return out


def record_dates(m: Model):
    out = []
    for rows, lay, keys in ((m.scan_tx, TX, ("date",)),
                            (m.scan_ct, CT, ("date_issued", "date_expired", "date_accepted", "date_completed"))):
        for r in rows:
            rec = r["rec"]
            if not isinstance(rec, dict):
                continue
            for k in keys:
                if k not in rec:
                    continue
                v = rec[k]
                raw = None if v is None else (v if isinstance(v, str) else json.dumps(v))
                parsed = parse_date(v)
                bad = parsed is None and raw is not None
                if k in lay["optdates"] and v == "":
                    bad = False
                out.append((r["response_id"], r["pos"], k, raw, parsed, bad))
    return out


def known_contract_ids(m: Model):
    ids = set()
    for r in m.scan_ct:
        rec = r["rec"]
        cid = rec.get("contract_id") if isinstance(rec, dict) else None
        if is_int(cid) and cid in m.stored_ct:
            ids.add(cid)
    return [(i,) for i in ids]


def failed_item_requests(m: Model):
    out = []
    for (p, c, cid), acct in m.item_requests.items():
        a = m.answers.get((p, c, cid))
        outcome = "missing" if a is None else ("degraded" if a["_label"] == "degraded" else None)
        if outcome is None:
            continue
        later = any(k[2] == cid and (k[0], v) > (p, acct) for k, v in m.item_requests.items())
        out.append((p, c, cid, outcome, later))
    return out


def type_id_requests(m: Model):
    out = set()
    for feed, rows in (("transactions", m.scan_tx), ("contract_items", m.attached)):
        for r in rows:
            rec = r["rec"]
            if isinstance(rec, dict) and "type_id" in rec and is_int(rec["type_id"], 2**31):
                out.add((r["poll_id"], r["character_id"], feed, rec["type_id"]))
    return out


def name_lookup_batches(m: Model):
    groups = defaultdict(list)
    for p, c, f, t in type_id_requests(m):
        groups[(p, c, f)].append(t)
    out = []
    for k, ids in groups.items():
        ids.sort()
        for b in range(0, len(ids), 1000):
            chunk = ids[b:b + 1000]
            out.append(k + (b // 1000, chunk, len(chunk)))
    return out


def name_coverage(m: Model):
    groups = defaultdict(lambda: [0, 0])
    for p, c, f, t in type_id_requests(m):
        g = groups[(p, c, f)]
        g[0] += 1
        g[1] += (p, c, t) in m.name_map
    return [k + tuple(v) for k, v in groups.items()]


def unresolved_type_ids(m: Model):
    resolved = {(p, i) for (p, c, i) in m.name_map}
    asked = defaultdict(set)
    for p, c, f, t in type_id_requests(m):
        if (p, t) not in resolved:
            asked[(p, t)].add(c)
    return [k + (len(v),) for k, v in asked.items()]


def name_changes(m: Model):
    sets = defaultdict(set)
    for (p, c, i), n in m.name_map.items():
        if n is not None:
            sets[(i, p)].add(n)
    by_id = defaultdict(list)
    for (i, p), s in sets.items():
        by_id[i].append((p, s))
    out = []
    for i, polls in by_id.items():
        polls.sort()
        for (p0, s0), (p1, s1) in zip(polls, polls[1:]):
            if s0 != s1:
                out.append((i, p1, p0, sorted(s0), sorted(s1)))
    return out


def ingest_counts(m: Model):
    g = defaultdict(lambda: [0, 0])
    for feed, rows in (("transactions", m.scan_tx), ("contracts", m.scan_ct), ("contract_items", m.attached)):
        for r in rows:
            c = g[(r["poll_id"], r["character_id"], feed)]
            c[0] += 1
            c[1] += r["reason"] is not None
    return [k + (f, f - s, s) for k, (f, s) in g.items()]


def reject_summary(m: Model):
    g = defaultdict(lambda: [0, set()])
    for feed, rid, pos, p, c, key, reason in m.rejected():
        g[(feed, reason)][0] += 1
        g[(feed, reason)][1].add(c)
    return [k + (v[0], len(v[1])) for k, v in g.items()]


def orphan_contract_items(m: Model):
    contracts = m.contracts()
    return [(k, v["contract_id"], k in m.stored_it) for k, v in m.contract_items().items()
            if v["contract_id"] is None or v["contract_id"] not in contracts]


def _seq(r):
    return (r["poll_id"], r["account_no"], r["request_no"], r["pos"])


def contract_first_sighting(m: Model):
    g = defaultdict(list)
    for r, t in m.decoded_ct():
        g[t["contract_id"]].append(r)
    out = []
    for k, rs in g.items():
        f = min(rs, key=_seq)
        out.append((k, f["poll_id"], f["character_id"], len(rs), len({r["character_id"] for r in rs}),
                    max(r["poll_id"] for r in rs)))
    return out


def shared_contracts(m: Model):
    g = defaultdict(set)
    for r, t in m.decoded_ct():
        g[t["contract_id"]].add(r["character_id"])
    table = m.contracts()
    return [(k, sorted(v), table[k]["character_id"]) for k, v in g.items() if len(v) >= 2]


def transaction_owner_changes(m: Model):
    new = m.market_transactions()
    return [(k, v["character_id"], new[k]["character_id"]) for k, v in m.stored_tx.items()
            if k in new and v["character_id"] != new[k]["character_id"]]


def contract_status_changes(m: Model):
    g = defaultdict(list)
    for r, t in m.decoded_ct():
        g[t["contract_id"]].append((r, t))
    out = []
    for k, rows in g.items():
        rows.sort(key=lambda p: _seq(p[0]))
        prev = m.stored_ct[k]["status"] if k in m.stored_ct else None
        has_prev = k in m.stored_ct
        for r, t in rows:
            if has_prev and prev != t["status"]:
                out.append((k, r["response_id"], r["pos"], r["poll_id"], r["character_id"], prev, t["status"],
                            t["status"] == "outstanding" and prev is not None and prev != "outstanding"))
            prev, has_prev = t["status"], True
    return out


def stale_stored_rows(m: Model, latest_poll):
    seen = defaultdict(set)
    for r, t in m.decoded_ct():
        seen[t["contract_id"]].add(r["poll_id"])
    return [(k, max(seen[k]) if seen[k] else None, v["status"]) for k, v in m.contracts().items()
            if latest_poll not in seen[k]]


def repeated_page_records(m: Model):
    g = defaultdict(list)
    for r in m.scan_tx:
        rec = r["rec"]
        tid = rec.get("transaction_id") if isinstance(rec, dict) else None
        if is_int(tid):
            g[(r["poll_id"], r["character_id"], tid)].append(r["request_no"])
    return [k + (len(v), min(v), max(v)) for k, v in g.items() if len(v) > 1]


def batch_key_conflicts(m: Model):
    out = []
    for feed, rows, key in (("transactions", m.decoded_tx(), "transaction_id"),
                            ("contracts", m.decoded_ct(), "contract_id"),
                            ("contract_items", m.decoded_items(), "record_id")):
        g = defaultdict(list)
        for r, t in rows:
            version = tuple(sorted((c, repr(v)) for c, v in t.items() if c != "character_id"))
            g[t[key]].append(version)
        out += [(feed, k, len(set(v)), len(v)) for k, v in g.items() if len(set(v)) > 1]
    return out


def late_responses(responses, polls):
    polls = sorted(polls, key=lambda p: p["poll_id"])
    deadline = {}
    for a, b in zip(polls, polls[1:] + [None]):
        deadline[a["poll_id"]] = b["started_at"] if b else a["started_at"] + timedelta(hours=a["interval_hours"])
    seen, out = set(), []
    for r in responses:
        if r["response_id"] in seen or r["poll_id"] not in deadline:
            continue
        seen.add(r["response_id"])
        d = deadline[r["poll_id"]]
        if r["landed_at"] >= d:
            out.append((r["response_id"], r["poll_id"], r["endpoint"], (r["landed_at"] - d).total_seconds() / 3600))
    return out


def repeated_landings(responses):
    g = defaultdict(list)
    for r in responses:
        g[r["response_id"]].append(r)
    return [(k, v[0]["poll_id"], v[0]["endpoint"], len(v)) for k, v in g.items() if len(v) > 1]


def account_coverage(responses, accounts):
    listed = defaultdict(list)
    for a in accounts:
        listed[a["character_id"]].append(a["account_no"])
    polls, ex = defaultdict(set), defaultdict(set)
    for r in responses:
        polls[r["character_id"]].add(r["poll_id"])
        ex[r["character_id"]].add(r["response_id"])
    chars = set(listed) | set(polls)
    return [(c, len(listed[c]), min(listed[c]) if listed[c] else None, len(polls[c]), len(ex[c])) for c in chars]


def repairable_placeholder_names(m: Model):
    best = {}
    for (p, c, i), n in m.name_map.items():
        if n is not None and (i not in best or p > best[i]):
            best[i] = p
    out = []
    for table, rows, key in (("market_transactions", m.market_transactions(), "transaction_id"),
                             ("contract_items", m.contract_items(), "record_id")):
        for k, v in rows.items():
            t = v["type_id"]
            if v["type_name"] in (placeholder(t), "Unknown (None)") and t in best:
                out.append((table, k, t, best[t]))
    return out


def keyset_chain_walk(m: Model):
    pages = [x for x in m.exchanges if x["character_id"] in m.accounts and x["endpoint"] == "transactions"
             and x["_label"] == "ok"]
    def pmin(x):
        ids = [r.get("transaction_id") for r in x["_items"] if isinstance(r, dict)]
        ids = [i for i in ids if is_int(i)]
        return min(ids) if ids else None
    mins = {x["response_id"]: pmin(x) for x in pages}
    depth = {}
    for x in sorted(pages, key=lambda x: x["request_no"]):
        if x["from_id"] is None:
            depth[x["response_id"]] = 1
            continue
        cands = [a for a in pages if a["poll_id"] == x["poll_id"] and a["character_id"] == x["character_id"]
                 and mins[a["response_id"]] == x["from_id"] and a["request_no"] < x["request_no"]]
        if not cands:
            depth[x["response_id"]] = None
            continue
        a = max(cands, key=lambda a: a["request_no"])
        d = depth.get(a["response_id"])
        depth[x["response_id"]] = None if d is None else d + 1
    return [(x["response_id"], x["poll_id"], x["character_id"], x["request_no"], depth[x["response_id"]])
            for x in pages]


def distinct_type_ids_per_poll(m: Model):
    g = defaultdict(set)
    for rows in (m.decoded_tx(), m.decoded_items()):
        for r, t in rows:
            if t["type_id"] is not None:
                g[r["poll_id"]].add(t["type_id"])
    return {p: len(s) for p, s in g.items()}


def transaction_shares(m: Model):
    g = defaultdict(int)
    for r in m.scan_tx:
        g[r["character_id"]] += 1
    total = sum(g.values())
    return {c: n / total for c, n in g.items()}
