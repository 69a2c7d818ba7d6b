"""Plain-Python replays of the daily loads, file by file, for comparison.

Written directly from the load rules, independent of the Spark code: each
file is applied to in-memory state in date order.
"""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

SENTINEL = dt.datetime(2999, 12, 31, 23, 59, 59)
PATTERNS = {
    "transactions": re.compile(r"^transactions_(\d{8})\.txt$"),
    "terminals": re.compile(r"^terminals_(\d{8})\.xlsx$"),
    "passport_blacklist": re.compile(r"^passport_blacklist_(\d{8})\.xlsx$"),
}


def file_date(name, feed):
    m = PATTERNS[feed].match(name or "")
    if not m:
        return None
    s = m.group(1)
    try:
        return dt.date(int(s[4:]), int(s[2:4]), int(s[:2]))
    except ValueError:
        return None


def parse_ts(s):
    if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def parse_amt(s):
    if s is None or not re.fullmatch(r"-?\d+([.,]\d+)?", s):
        return None
    try:
        v = Decimal(s.replace(",", ".")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if len(v.as_tuple().digits) <= 16 else None


def files_of(rows, feed):
    out = {}
    for r in rows:
        d = file_date(r["file_name"], feed)
        if d is not None:
            out.setdefault((d, r["file_name"]), []).append(r)
    return [(d, n, out[(d, n)]) for d, n in sorted(out)]


def replay_transactions(rows, card_nums):
    fact = {}
    verdicts = {}
    for d, name, rs in files_of(rows, "transactions"):
        ids = [r["transaction_id"] for r in rs]
        checks = {
            "null_key": any(i is None for i in ids),
            "duplicate_key": len(set(i for i in ids if i is not None)) < len([i for i in ids if i is not None])
            or any(i in fact for i in ids if i is not None),
            "orphan": any(r["card_num"] is not None and r["card_num"] not in card_nums for r in rs),
            "domain": any(
                (r["oper_type"] is not None and r["oper_type"] not in ("PAYMENT", "DEPOSIT", "WITHDRAW"))
                or (r["oper_result"] is not None and r["oper_result"] not in ("SUCCESS", "REJECT"))
                for r in rs
            ),
            "type": any(
                (r["transaction_date"] is not None and parse_ts(r["transaction_date"]) is None)
                or (r["amount"] is not None and parse_amt(r["amount"]) is None)
                for r in rs
            ),
            "length": any(
                (r["card_num"] is not None and len(r["card_num"]) > 19)
                or (r["terminal"] is not None and len(r["terminal"]) > 5)
                for r in rs
            ),
        }
        reason = next((k for k in ("null_key", "duplicate_key", "orphan", "domain", "type", "length") if checks[k]), None)
        verdicts[name] = ("transactions", d, "accepted" if reason is None else "rejected", reason)
        if reason is None:
            for r in rs:
                fact[r["transaction_id"]] = (
                    r["transaction_id"], parse_ts(r["transaction_date"]), r["card_num"], r["oper_type"],
                    parse_amt(r["amount"]), r["oper_result"], r["terminal"],
                )
    return verdicts, list(fact.values())


def replay_blacklist(rows):
    stored = {}
    verdicts = {}
    for d, name, rs in files_of(rows, "passport_blacklist"):
        remaining = [r for r in rs if r["passport"] not in stored and not (r["passport"] is None and stored)]
        ps = [r["passport"] for r in remaining if r["passport"] is not None]
        reason = None
        if any(r["passport"] is None for r in remaining):
            reason = "null_key"
        elif len(set(ps)) < len(ps):
            reason = "duplicate_key"
        elif any(len(p) > 11 for p in ps):
            reason = "length"
        verdicts[name] = ("passport_blacklist", d, "accepted" if reason is None else "rejected", reason)
        if reason is None:
            for r in remaining:
                stored[r["passport"]] = r["date"].date()
    return verdicts, list(stored.items())


def terminal_file_ok(rs):
    ids = [r["terminal_id"] for r in rs]
    if any(i is None for i in ids):
        return "null_key"
    if len(set(ids)) < len(ids):
        return "duplicate_key"
    if any(r["terminal_type"] is not None and r["terminal_type"] not in ("ATM", "POS") for r in rs):
        return "domain"
    lim = {"terminal_id": 5, "terminal_type": 3, "terminal_city": 128, "terminal_address": 128}
    if any(r[c] is not None and len(r[c]) > n for r in rs for c, n in lim.items()):
        return "length"
    return None


def replay_terminals(rows, null_safe=False):
    attrs = ("terminal_type", "terminal_city", "terminal_address")
    hist = []  # dicts
    verdicts = {}
    changes = []
    for d, name, rs in files_of(rows, "terminals"):
        reason = terminal_file_ok(rs)
        verdicts[name] = ("terminals", d, "accepted" if reason is None else "rejected", reason)
        if reason is not None:
            continue
        L = dt.datetime(d.year, d.month, d.day)
        end = L - dt.timedelta(seconds=1)
        cur = {h["terminal_id"]: h for h in hist if h["deleted_flg"] == 0 and h["effective_to"] == SENTINEL}
        snap = {r["terminal_id"]: r for r in rs}
        ever = {h["terminal_id"] for h in hist}
        new_rows = []
        for tid, r in snap.items():
            if tid not in cur:
                changes.append((d, tid, "returned" if tid in ever else "new"))
                for h in hist:
                    if h["terminal_id"] == tid and h["deleted_flg"] == 1 and h["effective_to"] == SENTINEL:
                        h["effective_to"] = end
                new_rows.append({"terminal_id": tid, **{a: r[a] for a in attrs}, "effective_from": L,
                                 "effective_to": SENTINEL, "deleted_flg": 0})
            else:
                c = cur[tid]
                if null_safe:
                    diff = any(c[a] != r[a] for a in attrs)
                else:
                    diff = any(c[a] is not None and r[a] is not None and c[a] != r[a] for a in attrs)
                if diff:
                    changes.append((d, tid, "updated"))
                    c["effective_to"] = end
                    new_rows.append({"terminal_id": tid, **{a: r[a] for a in attrs}, "effective_from": L,
                                     "effective_to": SENTINEL, "deleted_flg": 0})
        for tid, c in cur.items():
            if tid not in snap:
                changes.append((d, tid, "deleted"))
                c["effective_to"] = end
                new_rows.append({"terminal_id": tid, **{a: c[a] for a in attrs}, "effective_from": L,
                                 "effective_to": SENTINEL, "deleted_flg": 1})
        hist.extend(new_rows)
    cols = ("terminal_id",) + attrs + ("effective_from", "effective_to", "deleted_flg")
    return verdicts, [tuple(h[c] for c in cols) for h in hist], changes


def replay_repair(rows, card_nums):
    """Repair the rejected transaction files one by one: the rows appended, with their file's name."""
    verdicts, fact = replay_transactions(rows, card_nums)
    stored, appended = {r[0] for r in fact}, []
    for d, name, rs in files_of(rows, "transactions"):
        if verdicts[name][2] == "accepted":
            continue
        sound = set()
        for r in rs:
            # A file of this row alone is accepted exactly when the row breaks no row-level rule.
            alone, _ = replay_transactions([r], card_nums)
            if r["transaction_id"] not in stored and alone[name][2] == "accepted":
                sound.add(tuple(r.items()))
        versions = [dict(r) for r in sound]
        ids = [r["transaction_id"] for r in versions]
        for r in versions:
            if ids.count(r["transaction_id"]) == 1:
                stored.add(r["transaction_id"])
                appended.append((r["transaction_id"], parse_ts(r["transaction_date"]), r["card_num"], r["oper_type"],
                                 parse_amt(r["amount"]), r["oper_result"], r["terminal"], name))
    return appended
