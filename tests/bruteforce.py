"""Plain-Python versions of the load and rule steps, row by row, for comparison.

They follow the documented semantics directly, with loops and dicts, on the
small test tables; nothing here is used by the library.
"""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib
import re
import unicodedata

LABELS = ["餐饮", "交通", "购物", "娱乐", "教育", "转账", "住宿", "理财", "还款", "其他"]
FIELDS = [
    "trade_time", "trade_type", "counterparty", "product", "direction_text", "amount_text",
    "payment_method", "status", "order_id", "merchant_order_id", "note",
]
WS = "\t\n\x0b\x0c\r \x85\xa0                　"


def ustrip(s):
    return None if s is None else s.strip(WS)


def merchant_key(s: str) -> str:
    """Case, accents and width folded away; spaces and punctuation kept."""
    decomposed = unicodedata.normalize("NFKD", s)
    return "".join(c for c in decomposed if not unicodedata.combining(c)).casefold()


def sha32(s) -> str:
    return hashlib.sha256((s or "").encode("utf-8")).hexdigest()[:32]


def parse_amount(text):
    if text is None:
        return None
    t = text.replace(",", "")
    if not re.fullmatch(f"[{WS}]*-?[0-9]+(\\.[0-9]+)?[{WS}]*", t):
        return None
    v = decimal.Decimal(t.strip(WS)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return None if abs(v) >= 10**8 else v


def parse_time(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def clean(records: list[dict]) -> list[dict]:
    seen = {}
    for r in records:
        seen.setdefault((r["source_file"], r["record_no"]), r)
    out = []
    for key in sorted(seen):
        r = seen[key]
        if r["trade_time"] in (None, ""):
            continue
        if any(r[f] is None for f in FIELDS):
            continue
        t, a = parse_time(r["trade_time"]), parse_amount(r["amount_text"])
        d = {"支出": 1, "收入": 0}.get(r["direction_text"])
        if t is None or a is None or d is None or r["order_id"] == "":
            continue
        out.append(
            dict(
                source_file=r["source_file"], record_no=r["record_no"], trade_time=t,
                trade_type=r["trade_type"], counterparty=r["counterparty"], amount=a, direction=d,
                payment_method=r["payment_method"], status=r["status"], trans_hash=sha32(r["order_id"]),
            )
        )
    return out


def rule_label(name: str, rules: list[dict]):
    best = None
    for r in rules:
        if r["keyword"] is not None and r["keyword"] in name:
            k = (r["cat_rank"], r["kw_rank"])
            if best is None or k < best[0]:
                best = (k, r["main_cat"])
    return None if best is None else best[1]


def sanitize(reply):
    if reply is None:
        return None
    s = ustrip(reply).replace('"', "")
    m = re.search("[\r\n，,。:：]", s)
    if m:
        s = ustrip(s[: m.start()])
    return s if s in LABELS else "其他"


def load(records, rules, replies, merchants, categories, facts):
    """The whole batch load; returns (categories, merchants, facts, resolved)."""
    rows = clean(records)
    reply_of = {r["counterparty"]: r["reply"] for r in replies}
    label = {}
    for r in rows:
        n = r["counterparty"]
        if n not in label:
            hit = rule_label(n, rules)
            label[n] = hit if hit is not None else sanitize(reply_of.get(n))
    cats = [dict(c) for c in categories]
    next_cat = max([c["category_id"] for c in cats] or [0])
    for r in rows:
        lab = label[r["counterparty"]]
        if lab is not None and not any(c["main_cat"] == lab for c in cats):
            next_cat += 1
            cats.append(dict(category_id=next_cat, main_cat=lab, sub_cat=lab, is_essential=0))
    mers = [dict(m) for m in merchants]
    known = {merchant_key(m["original_name"]) for m in mers}
    next_peer = max([m["peer_id"] for m in mers] or [0])
    for r in rows:
        k = merchant_key(r["counterparty"])
        if k not in known:
            known.add(k)
            next_peer += 1
            mers.append(dict(peer_id=next_peer, original_name=r["counterparty"], refined_name=None, category_id=None))
    resolved = []
    for r in rows:
        k = merchant_key(r["counterparty"])
        peer = min(m["peer_id"] for m in mers if merchant_key(m["original_name"]) == k)
        lab = label[r["counterparty"]]
        cat = None if lab is None else min(c["category_id"] for c in cats if c["main_cat"] == lab)
        resolved.append(dict(r, peer_id=peer, category_id=cat))
    out_facts = [dict(f) for f in facts]
    stored = {f["trans_hash"] for f in out_facts}
    next_id = max([f["trans_id"] for f in out_facts] or [0])
    for r in resolved:
        if r["trans_hash"] not in stored:
            stored.add(r["trans_hash"])
            next_id += 1
            out_facts.append(
                dict(
                    trans_id=next_id, trade_time=r["trade_time"], trade_type=r["trade_type"], amount=r["amount"],
                    direction=r["direction"], payment_method=r["payment_method"], status=r["status"],
                    trans_hash=r["trans_hash"], peer_id=r["peer_id"], category_id=None,
                    product_desc=None, raw_note=None, _file=r["source_file"],
                )
            )
    last_by_key, last_by_hash = {}, {}
    for r in resolved:
        if r["category_id"] is not None:
            last_by_key[merchant_key(r["counterparty"])] = r["category_id"]
            last_by_hash[r["trans_hash"]] = r["category_id"]
    for m in mers:
        m["category_id"] = last_by_key.get(merchant_key(m["original_name"]), m["category_id"])
    for f in out_facts:
        f["category_id"] = last_by_hash.get(f["trans_hash"], f["category_id"])
    return cats, mers, out_facts, resolved


# Rule building ----------------------------------------------------------------

OWNERSHIP = ["转账", "还款", "理财", "住宿", "购物", "交通", "餐饮", "娱乐", "教育", "其他"]
PATTERNS = [
    ("其他", ["造型", "发艺", "理发", "美发", "美发店"]),
    ("转账", ["发给", "红包", "转账", "妈妈", "爸爸", "家人", "朋友", "同学"]),
    ("还款", ["银行", "信用卡", "还款"]),
    ("理财", ["理财", "基金", "零钱通", "理财通"]),
    ("购物", ["超市", "便利店", "生鲜"]),
    ("住宿", ["宾馆", "酒店", "民宿", "旅馆"]),
    ("娱乐", ["游戏", "软件", "订阅", "会员"]),
]


def unfence(reply: str) -> str:
    s = ustrip(reply)
    if s.startswith("```"):
        s = s.split("\n", 1)[1] if "\n" in s else ""
        if "```" in s:
            s = s[: s.rindex("```")]
    return s


def parse_object(body: str):
    import json

    try:
        value = json.loads(body, object_pairs_hook=list)
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def candidates(replies: list[dict]) -> list[tuple[str, str]]:
    """(main_cat, keyword) occurrences in order, repeats kept."""
    out = []
    for r in sorted(replies, key=lambda r: r["reply_id"]):
        if r["stage"] != "review":
            continue
        pairs = parse_object(unfence(r["reply"]))
        if pairs is None:
            continue
        for key, value in pairs:
            if key not in LABELS or not isinstance(value, list):
                continue
            kws = dict(value).get("keywords")
            if not isinstance(kws, list):
                continue
            for k in kws:
                if isinstance(k, str):
                    out.append((key, ustrip(k)))
    return out


def valid(keyword: str, names: set[str]) -> bool:
    k = ustrip(keyword)
    if not k or k in ("/", "-", "_", ".", "...") or len(k) <= 1:
        return False
    if len(k) < 3 and re.fullmatch(r"[A-Za-z0-9_*-]+", k):
        return False
    return k in names


def build(replies, merchants, pins):
    names = {m["original_name"] for m in merchants}
    rules: dict[str, list[str]] = {label: [] for label in LABELS}
    for cat, kw in candidates(replies):
        if kw not in rules[cat]:
            rules[cat].append(kw)
    rules = {c: [k for k in kws if valid(k, names)] for c, kws in rules.items()}
    for pin in sorted(pins, key=lambda p: p["pin_rank"]):
        if pin["target_cat"] not in LABELS:
            continue
        for c in rules:
            rules[c] = [k for k in rules[c] if k != pin["keyword"]]
        rules[pin["target_cat"]].append(pin["keyword"])
    moved: dict[str, list[str]] = {c: [] for c in LABELS}
    for c in LABELS:
        for k in rules[c]:
            target = next((t for t, pats in PATTERNS if any(p in k for p in pats)), c)
            if k not in moved[target]:
                moved[target].append(k)
    owner = {}
    for c in OWNERSHIP:
        for k in moved[c]:
            owner.setdefault(k, c)
    final = {(owner[k], k) for k in owner}
    covered_by = [k for _, k in final]
    for n in sorted(names):
        if not any(k in n for k in covered_by) and valid(n, names) and ("其他", n) not in final:
            final.add(("其他", n))
    return final


def dropped(replies, merchants):
    names = {m["original_name"] for m in merchants}
    out = []
    for cat, kw in candidates(replies):
        if not valid(kw, names):
            out.append((cat, kw))
    return out


# History, overrides, variants -------------------------------------------------


def reclassify(merchants, facts, categories, rules, replies):
    reply_of = {r["counterparty"]: r["reply"] for r in replies}
    cats = [dict(c) for c in categories]
    next_cat = max([c["category_id"] for c in cats] or [0])
    labels = {}
    for m in sorted(merchants, key=lambda m: m["peer_id"]):
        hit = rule_label(m["original_name"], rules)
        lab = hit if hit is not None else sanitize(reply_of.get(m["original_name"]))
        labels[m["peer_id"]] = lab
        if lab is not None and not any(c["main_cat"] == lab for c in cats):
            next_cat += 1
            cats.append(dict(category_id=next_cat, main_cat=lab))
    out_m = {}
    for m in merchants:
        lab = labels[m["peer_id"]]
        out_m[m["peer_id"]] = (
            min(c["category_id"] for c in cats if c["main_cat"] == lab) if lab is not None else m["category_id"]
        )
    out_f = {f["trans_id"]: out_m.get(f["peer_id"], f["category_id"]) if f["peer_id"] in out_m else f["category_id"] for f in facts}
    return cats, out_m, out_f


def override_merchants(merchants, facts, overrides):
    fixes = sorted(overrides, key=lambda o: o["fix_no"])
    out_m, out_f = {}, {}
    for m in merchants:
        value = m["category_id"]
        for o in fixes:
            if merchant_key(o["original_name"]) == merchant_key(m["original_name"]):
                value = o["category_id"]
        out_m[m["peer_id"]] = value
    for f in facts:
        value = f["category_id"]
        for o in fixes:
            if o["peer_id"] == f["peer_id"]:
                value = o["category_id"]
        out_f[f["trans_id"]] = value
    return out_m, out_f


def variants(merchants):
    groups = {}
    for m in merchants:
        groups.setdefault(merchant_key(m["original_name"]), []).append(m)
    out = set()
    for rows in groups.values():
        if len({m["original_name"] for m in rows}) >= 2:
            rows = sorted(rows, key=lambda m: m["peer_id"])
            out.add((rows[0]["original_name"], tuple(m["peer_id"] for m in rows), tuple(m["original_name"] for m in rows)))
    return out
