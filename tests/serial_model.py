"""A plain-Python model of serial order admission, used as the brute-force reference.

It serves requests one at a time exactly as the rules read, with dictionaries for the
running state, on tables small enough to hold in memory.
"""

from __future__ import annotations

import math
import os

import pandas as pd

CUTOFF = {"breakfast": 6 * 3600, "lunch": 10 * 3600, "dinner": 15 * 3600}


def _read(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def _none(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def load(folder: str) -> dict:
    t = {n: _read(folder, n) for n in ["menus", "ingredient_stock", "recipes", "customers", "targets", "allergies",
                                       "couriers", "meal_orders", "schedules", "deliveries", "order_requests"]}
    menus = {int(r.menu_id): r for r in t["menus"].itertuples()}
    stock = {int(r.stock_id): r for r in t["ingredient_stock"].itertuples()}
    customers = {int(r.customer_id): r for r in t["customers"].itertuples()}
    targets = {int(r.customer_id): r for r in t["targets"].itertuples()}
    conflicts: dict[tuple[int, int], int] = {}
    allergies = t["allergies"].drop_duplicates()
    for a in allergies.itertuples():
        name = _none(a.allergy_name)
        if name is None:
            continue
        nl = name.lower()
        for mid, m in menus.items():
            cat = _none(m.allergen_category)
            hit = (cat is not None and cat.lower() in nl) or nl in m.ingredients.lower()
            if hit:
                conflicts[(int(a.customer_id), mid)] = conflicts.get((int(a.customer_id), mid), 0) + 1
    lines: dict[int, dict[int, int]] = {}
    for r in t["recipes"].itertuples():
        if int(r.stock_id) in stock:
            d = lines.setdefault(int(r.menu_id), {})
            d[int(r.stock_id)] = d.get(int(r.stock_id), 0) + int(r.amount)
    orders = t["meal_orders"]
    sched = t["schedules"].dropna(subset=["order_id"])
    j = sched.merge(orders, on="order_id", suffixes=("_s", ""))
    daily: dict = {}
    for r in j.itertuples():
        m = menus.get(int(r.menu_id))
        if m is None:
            continue
        key = (int(r.customer_id), pd.Timestamp(r.delivery_date).date())
        daily[key] = daily.get(key, 0) + int(m.kcal) * int(r.portions)
    dl = t["deliveries"]
    open_rows = dl[dl.delivery_status.fillna("").str.lower() == "in_transit"].merge(
        t["schedules"][["schedule_id", "delivery_date"]], on="schedule_id")
    busy = {(pd.Timestamp(r.delivery_date).date(), int(r.courier_id)) for r in open_rows.itertuples()}
    return {"t": t, "menus": menus, "stock": stock, "customers": customers, "targets": targets,
            "conflicts": conflicts, "lines": lines, "daily": daily, "busy": busy,
            "couriers": sorted(set(int(c) for c in t["couriers"].courier_id))}


class Confirmations:
    """Serves delivery confirmations in turn, and frees couriers without an open delivery left on a date."""

    def __init__(self, tables: dict):
        dates = {int(s.schedule_id): pd.Timestamp(s.delivery_date).date() for s in tables["schedules"].itertuples()}
        self.rows: dict = {}
        for d in tables["deliveries"].itertuples():
            if int(d.schedule_id) in dates:
                self.rows.setdefault(int(d.schedule_id), []).append([int(d.courier_id), _none(d.delivery_status) or ""])
        self.dates = dates
        self.waiting = sorted(tables["confirm_requests"].itertuples(), key=lambda r: (r.confirmed_at, r.request_id))
        self.reasons: dict = {}

    def serve(self, until, busy: set) -> None:
        """Serve all confirmations up to a time."""
        while self.waiting and (until is None or self.waiting[0].confirmed_at <= until):
            r = self.waiting.pop(0)
            sid = int(r.schedule_id)
            rows, date = self.rows.get(sid), self.dates.get(sid)
            reason = None
            if not rows:
                reason = "SCHEDULE_NOT_FOUND"
            elif date > pd.Timestamp(r.confirmed_at).date():
                reason = "FUTURE_DELIVERY"
            elif any(status.lower() == "delivered" for _, status in rows):
                reason = "ALREADY_DELIVERED"
            self.reasons[int(r.request_id)] = reason
            if reason is None:
                couriers = {c for c, _ in rows}
                for row in rows:
                    row[1] = "delivered"
                still = {c for other, found in self.rows.items() if self.dates[other] == date
                         for c, status in found if status.lower() == "in_transit"}
                busy -= {(date, c) for c in couriers - still}


def serve(folder: str, with_cap: bool = True, with_couriers: bool = True, confirmed: dict | None = None) -> tuple[dict, dict]:
    """Returns ({request_id: (reason, delivery_date, courier_id, total_price)}, final stock).

    If `confirmed` is given, delivery confirmations are served in between, and their reasons
    are put there.
    """
    m = load(folder)
    confirmations = None
    if confirmed is not None:
        confirmations = Confirmations(m["t"] | {"confirm_requests": _read(folder, "confirm_requests")})
    reqs = m["t"]["order_requests"].drop_duplicates("request_id").sort_values(["requested_at", "request_id"])
    avail = {}
    grams = {}
    qty = {}
    for sid, s in m["stock"].items():
        q, g = int(s.quantity), int(s.loose_grams)
        avail[sid] = q if s.unit == "pcs" else q * 1000 + g
        qty[sid], grams[sid] = q, g
    daily = dict(m["daily"])
    taken: dict = {}
    out = {}
    for r in reqs.itertuples():
        if confirmations:
            confirmations.serve(r.requested_at, m["busy"])
        slot = _none(r.slot)
        slot_n = slot.lower() if slot is not None and slot.lower() in CUTOFF else None
        ts = pd.Timestamp(r.requested_at)
        day = None
        if slot_n:
            secs = ts.hour * 3600 + ts.minute * 60 + ts.second
            day = (ts + pd.Timedelta(days=1)).date() if secs > CUTOFF[slot_n] else ts.date()
        cid, mid = int(r.customer_id), int(r.menu_id)
        portions = _none(r.portions)
        menu = m["menus"].get(mid)
        cust = m["customers"].get(cid)
        status = _none(cust.status) if cust is not None else None
        not_sub = status is not None and status.lower() != "subscribed"
        target = m["targets"].get(cid)
        allergen = (cid, mid) in m["conflicts"]
        need = {}
        if portions is not None and menu is not None:
            need = {sid: amt * int(portions) for sid, amt in m["lines"].get(mid, {}).items()}
        short = any(avail[sid] < n for sid, n in need.items())
        reason = None
        if with_cap:
            okcal = None if portions is None or menu is None else int(menu.kcal) * int(portions)
            over = (target is not None and okcal is not None
                    and daily.get((cid, day), 0) + okcal > int(target.target_kcal))
            rules = [("BAD_SLOT", slot_n is None), ("MENU_NOT_FOUND", menu is None),
                     ("NO_TARGET", target is None), ("CALORIE_CAP", over), ("NOT_SUBSCRIBED", not_sub),
                     ("ALLERGEN", allergen), ("OUT_OF_STOCK", short), ("BAD_PORTIONS", portions is None),
                     ("UNKNOWN_CUSTOMER", cust is None)]
        else:
            rules = [("BAD_SLOT", slot_n is None), ("NOT_SUBSCRIBED", not_sub), ("NO_TARGET", target is None),
                     ("ALLERGEN", allergen), ("OUT_OF_STOCK", short), ("BAD_PORTIONS", portions is None),
                     ("UNKNOWN_CUSTOMER", cust is None), ("MENU_NOT_FOUND", menu is None)]
        for code, failed in rules:
            if failed:
                reason = code
                break
        courier = None
        if reason is None and with_couriers:
            free = [c for c in m["couriers"] if (day, c) not in m["busy"] and (day, c) not in taken]
            if not free:
                reason = "NO_COURIER"
            else:
                courier = free[0]
        if reason is None:
            if with_couriers:
                taken[(day, courier)] = True
            if with_cap:
                daily[(cid, day)] = daily.get((cid, day), 0) + int(menu.kcal) * int(portions)
            for sid, n in need.items():
                avail[sid] -= n
                if m["stock"][sid].unit == "pcs":
                    qty[sid] -= n
                else:
                    grams[sid] -= n
                    if grams[sid] < 0:
                        b = math.ceil(-grams[sid] / 1000)
                        qty[sid] -= b
                        grams[sid] += 1000 * b
            out[int(r.request_id)] = (None, day, courier, int(menu.price) * int(portions))
        else:
            out[int(r.request_id)] = (reason, day, None, None)
    if confirmations:
        confirmations.serve(None, m["busy"])
        confirmed.update(confirmations.reasons)
    return out, {sid: (qty[sid], grams[sid]) for sid in qty}
