"""A sequential, plain-Python model of the ledger ingest, used as the brute-force check.

It follows the written rules one record at a time, with dicts and loops, and shares no
code with the Spark plan.
"""

from __future__ import annotations

import json
import re
from datetime import datetime

ENDPOINTS = ("transactions", "contracts", "contract_items", "names")
BIG = 2**63
I32 = 2**31
DATE_RE = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})Z")
ABSENT = object()


def is_int(v, bound=BIG):
    return isinstance(v, int) and not isinstance(v, bool) and -bound <= v < bound


def is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def parse_date(v):
    if not isinstance(v, str):
        return None
    m = DATE_RE.fullmatch(v)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups())
    try:
        return datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


TX = dict(
    fields=[("transaction_id", "transaction_id", "bigint", None), ("date", "date", "date", None),
            ("type_id", "type_id", "int", None), ("unit_price", "unit_price", "double", None),
            ("quantity", "quantity", "int", None), ("client_id", "client_id", "bigint", None),
            ("location_id", "location_id", "bigint", None), ("is_buy", "is_buy_order", "boolean", None)],
    required=["type_id", "transaction_id", "date", "unit_price", "quantity", "client_id", "location_id", "is_buy"],
    notnull=["transaction_id", "date"], lengths={}, key="transaction_id", optdates=())
CT = dict(
    fields=[("contract_id", "contract_id", "bigint", None), ("issuer_id", "issuer_id", "bigint", None),
            ("issuer_corporation_id", "issuer_corporation_id", "bigint", None),
            ("assignee_id", "assignee_id", "bigint", None), ("acceptor_id", "acceptor_id", "bigint", None),
            ("start_location_id", "start_location_id", "bigint", None),
            ("end_location_id", "end_location_id", "bigint", None), ("type", "type", "string", None),
            ("status", "status", "string", None), ("title", "title", "string", ""),
            ("for_corporation", "for_corporation", "boolean", False), ("availability", "availability", "string", None),
            ("date_issued", "date_issued", "date", None), ("date_expired", "date_expired", "date", None),
            ("date_accepted", "date_accepted", "date", None), ("date_completed", "date_completed", "date", None),
            ("days_to_complete", "days_to_complete", "int", None), ("price", "price", "double", 0.0),
            ("reward", "reward", "double", 0.0), ("collateral", "collateral", "double", 0.0),
            ("buyout", "buyout", "double", 0.0), ("volume", "volume", "double", 0.0)],
    required=["contract_id", "issuer_id", "issuer_corporation_id", "date_issued"],
    notnull=["contract_id", "date_issued"], lengths={"type": 50, "status": 50, "title": 255, "availability": 50},
    key="contract_id", optdates=("date_expired", "date_accepted", "date_completed"))
IT = dict(
    fields=[("record_id", "record_id", "bigint", None), ("type_id", "type_id", "int", None),
            ("quantity", "quantity", "int", 1), ("raw_quantity", "raw_quantity", "int", None),
            ("is_included", "is_included", "boolean", True), ("is_singleton", "is_singleton", "boolean", False)],
    required=["type_id", "record_id"], notnull=["record_id"], lengths={}, key="record_id", optdates=())


def type_ok(v, kind):
    if v is None:
        return True
    return {"bigint": is_int(v), "int": is_int(v, I32), "double": is_num(v), "boolean": isinstance(v, bool),
            "string": isinstance(v, str), "date": isinstance(v, str)}[kind]


def reason(rec, lay):
    if not isinstance(rec, dict):
        return "not_object"
    for k in lay["required"]:
        if k not in rec:
            return f"missing:{k}"
    for k in lay["notnull"]:
        if rec[k] is None:
            return f"null:{k}"
    for k, _, kind, _ in lay["fields"]:
        if k in rec and not type_ok(rec[k], kind):
            return f"type:{k}"
    for k, _, _, _ in lay["fields"]:
        if k in lay["lengths"] and isinstance(rec.get(k), str) and len(rec[k]) > lay["lengths"][k]:
            return f"length:{k}"
    return None


def typed(rec, lay):
    out = {}
    for k, col, kind, default in lay["fields"]:
        if k not in rec:
            out[col] = default
            continue
        v = rec[k]
        if v is None:
            out[col] = None
        elif kind == "date":
            out[col] = parse_date(None if (k in lay["optdates"] and v == "") else v)
        elif kind == "double":
            out[col] = float(v)
        else:
            out[col] = v
    return out


def placeholder(type_id):
    return f"Unknown ({type_id})" if type_id is not None else "Unknown (None)"


class Model:
    def __init__(self, responses, accounts, stored_tx, stored_ct, stored_it, page_size=2500):
        self.page_size = page_size
        seen = {}
        for r in responses:
            ep = r["endpoint"]
            if ep not in ENDPOINTS or (ep == "contract_items" and r["contract_id"] is None):
                continue
            seen.setdefault(r["response_id"], r)
        self.exchanges = list(seen.values())
        self.accounts = {}
        for a in accounts:
            c = a["character_id"]
            self.accounts[c] = min(self.accounts.get(c, a["account_no"]), a["account_no"])
        self.stored_tx = {r["transaction_id"]: dict(r) for r in stored_tx}
        self.stored_ct = {r["contract_id"]: dict(r) for r in stored_ct}
        self.stored_it = {r["record_id"]: dict(r) for r in stored_it}
        for x in self.exchanges:
            x["_label"], x["_items"] = self._label(x)
            x["_records"] = len(x["_items"]) if x["_label"] == "ok" else None
        self._decide()
        self._scan()

    @staticmethod
    def _label(x):
        items = None
        if x["body"] is not None:
            try:
                v = json.loads(x["body"])
                if isinstance(v, list):
                    items = v
            except ValueError:
                pass
        ok = x["http_status"] == 200 and items is not None
        ep, st = x["endpoint"], x["http_status"]
        if ok:
            return "ok", items
        if ep in ("transactions", "contracts"):
            return ("retry" if st == 420 else "failed"), None
        if ep == "contract_items":
            return ({404: "empty", 420: "retry"}.get(st, "degraded")), None
        return "degraded", None

    def _decide(self):
        groups = {}
        for x in self.exchanges:
            if x["character_id"] in self.accounts:
                groups.setdefault((x["poll_id"], x["character_id"]), []).append(x)
        self.groups = groups
        self.cursors, self.pending, self.status, self.ct_ok = {}, {}, {}, {}
        for key, xs in groups.items():
            tx = sorted([x for x in xs if x["endpoint"] == "transactions" and x["_label"] != "retry"],
                        key=lambda x: x["request_no"])
            if any(x["_label"] == "failed" for x in tx):
                state, nxt = "failed", None
            elif not tx:
                state, nxt = "missing", None
            else:
                last = tx[-1]
                if last["_records"] < self.page_size:
                    state, nxt = "done", None
                else:
                    ids = [r.get("transaction_id") for r in last["_items"] if isinstance(r, dict)]
                    ids = [i for i in ids if is_int(i)]
                    state, nxt = "more", (min(ids) if ids else None)
            self.cursors[key] = (state, nxt)
            ct = sorted([x for x in xs if x["endpoint"] == "contracts" and x["_label"] != "retry"],
                        key=lambda x: x["request_no"])
            failed = any(x["_label"] == "failed" for x in ct)
            if failed:
                pages = []
            elif not ct:
                pages = [1]
            else:
                last = ct[-1]
                p = last["total_pages"] if last["total_pages"] is not None else 1
                if last["_records"] == 0 or last["page"] is None or last["page"] >= p:
                    pages = []
                else:
                    pages = list(range(last["page"] + 1, p + 1))
            self.pending[key] = pages
            complete = (not failed) and bool(ct) and not pages
            self.ct_ok[key] = complete
            tst = "unfinished" if state in ("more", "missing") else state
            if state != "done":
                cst = "skipped"
            elif failed:
                cst = "failed"
            elif not complete:
                cst = "unfinished"
            else:
                cst = "done"
            for feed, s in (("transactions", tst), ("contracts", cst)):
                fx = [x for x in xs if x["endpoint"] == feed]
                self.status[key + (feed,)] = (
                    s, sum(1 for x in fx if x["_label"] != "retry"),
                    sum(x["_records"] for x in fx if x["_label"] == "ok"),
                    sum(1 for x in fx if x["_label"] == "retry"))
        self.kept = []
        for key, xs in groups.items():
            if self.cursors[key][0] != "done":
                continue
            for x in xs:
                if x["_label"] == "retry":
                    continue
                if x["endpoint"] in ("contracts", "contract_items") and not self.ct_ok[key]:
                    continue
                self.kept.append(x)

    def _scan(self):
        def rows(ep):
            out = []
            for x in self.kept:
                if x["endpoint"] == ep and x["_label"] == "ok":
                    for pos, rec in enumerate(x["_items"]):
                        out.append(dict(response_id=x["response_id"], poll_id=x["poll_id"],
                                        character_id=x["character_id"], account_no=self.accounts[x["character_id"]],
                                        request_no=x["request_no"], page=x["page"], contract_id=x["contract_id"],
                                        pos=pos, rec=rec))
            return out

        self.scan_tx, self.scan_ct, self.scan_items, self.scan_names = (
            rows("transactions"), rows("contracts"), rows("contract_items"), rows("names"))
        nm = {}
        for r in self.scan_names:
            rec = r["rec"] if isinstance(r["rec"], dict) else {}
            i, n, c = rec.get("id"), rec.get("name"), rec.get("category")
            i = i if is_int(i) else None
            n = n if isinstance(n, str) else None
            c = c if isinstance(c, str) else None
            r.update(id=i, name=n, category=c)
            if c == "inventory_type" and i is not None:
                k = (r["poll_id"], r["character_id"], i)
                o = (r["request_no"], r["pos"])
                if k not in nm or o > nm[k][0]:
                    nm[k] = (o, n)
        self.name_map = {k: v[1] for k, v in nm.items()}

        for r in self.scan_tx:
            r["reason"] = reason(r["rec"], TX)
        for r in self.scan_ct:
            r["reason"] = reason(r["rec"], CT)
        # item requests
        sightings = []
        for r in self.scan_ct:
            rec = r["rec"]
            cid = rec.get("contract_id") if isinstance(rec, dict) else None
            if is_int(cid):
                sightings.append((r, cid))
        first_valid = {}
        for r, cid in sightings:
            if r["reason"] is None:
                u = (r["poll_id"], r["account_no"])
                first_valid[cid] = min(first_valid.get(cid, u), u)
        req = {}
        for r, cid in sightings:
            u = (r["poll_id"], r["account_no"])
            t = r["rec"].get("type")
            if t in ("item_exchange", "auction") and isinstance(t, str) and cid not in self.stored_ct:
                fv = first_valid.get(cid)
                if fv is None or u <= fv:
                    req[(r["poll_id"], r["character_id"], cid)] = r["account_no"]
        self.item_requests = req
        answers = {}
        for x in self.kept:
            if x["endpoint"] == "contract_items":
                k = (x["poll_id"], x["character_id"], x["contract_id"])
                if k not in answers or x["request_no"] > answers[k]["request_no"]:
                    answers[k] = x
        self.answers = answers
        self.attached = []
        for k, acct in req.items():
            x = answers.get(k)
            if x is not None and x["_label"] == "ok":
                for pos, rec in enumerate(x["_items"]):
                    self.attached.append(dict(response_id=x["response_id"], poll_id=x["poll_id"],
                                              character_id=x["character_id"], account_no=acct,
                                              request_no=x["request_no"], contract_id=k[2], pos=pos, rec=rec))
        for r in self.attached:
            r["reason"] = reason(r["rec"], IT)

    def name_for(self, poll, char, type_id):
        k = (poll, char, type_id)
        if k in self.name_map:
            return self.name_map[k]
        return placeholder(type_id)

    def decoded_tx(self):
        out = []
        for r in self.scan_tx:
            if r["reason"] is None:
                t = typed(r["rec"], TX)
                t.update(character_id=r["character_id"],
                         type_name=self.name_for(r["poll_id"], r["character_id"], t["type_id"]))
                out.append((r, t))
        return out

    def decoded_ct(self):
        out = []
        for r in self.scan_ct:
            if r["reason"] is None:
                t = typed(r["rec"], CT)
                t.update(character_id=r["character_id"])
                out.append((r, t))
        return out

    def decoded_items(self):
        out = []
        for r in self.attached:
            if r["reason"] is None:
                t = typed(r["rec"], IT)
                t.update(contract_id=r["contract_id"],
                         type_name=self.name_for(r["poll_id"], r["character_id"], t["type_id"]))
                out.append((r, t))
        return out

    @staticmethod
    def _seq(r):
        return (r["poll_id"], r["account_no"], r["request_no"], r["pos"])

    def market_transactions(self):
        table = {k: dict(v) for k, v in self.stored_tx.items()}
        for r, t in sorted(self.decoded_tx(), key=lambda p: self._seq(p[0])):
            table[t["transaction_id"]] = t
        return table

    def contracts(self):
        table = {k: dict(v) for k, v in self.stored_ct.items()}
        for r, t in sorted(self.decoded_ct(), key=lambda p: self._seq(p[0])):
            k = t["contract_id"]
            if k in table:
                for c in ("status", "date_accepted", "date_completed", "acceptor_id"):
                    table[k][c] = t[c]
            else:
                table[k] = t
        return table

    def contract_items(self):
        table = {k: dict(v) for k, v in self.stored_it.items()}
        for r, t in sorted(self.decoded_items(), key=lambda p: self._seq(p[0])):
            table.setdefault(t["record_id"], t)
        return table

    def rejected(self):
        out = []
        for feed, rows, lay in (("transactions", self.scan_tx, TX), ("contracts", self.scan_ct, CT),
                                ("contract_items", self.attached, IT)):
            for r in rows:
                if r["reason"] is not None:
                    rec = r["rec"]
                    key = rec.get(lay["key"]) if isinstance(rec, dict) else None
                    out.append((feed, r["response_id"], r["pos"], r["poll_id"], r["character_id"],
                                key if is_int(key) else None, r["reason"]))
        return out
