"""A plain-Python statement of the statistical forecast, used as the
brute-force reference in tests. Doubles behave as in any IEEE engine;
rounding to cents follows toFixed(2) on the exact binary value."""

from __future__ import annotations

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal


def r2(x: float) -> float:
    if x < 0:
        return -r2(-x)
    return float(Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def mean(values):
    total = 0.0
    for v in values:
        total += v
    return total / len(values)


def forecast(series, days, stock, as_of, min_demand=0.25, max_days=30):
    series = [float(v) for v in series if v >= 0] or [0.0]
    recent_win = series[-7:]
    prev_win = series[-14:-7] if len(series) > 7 else []
    recent = mean(recent_win)
    previous = mean(prev_win) if prev_win else recent
    trend = recent - previous
    avg = mean(series)
    std = math.sqrt(mean([(v - avg) * (v - avg) for v in series]))
    vol = std / recent if recent > 0 else 1.0
    acc = max(55.0, min(96.0, r2(95 - vol * 12)))
    preds = []
    for d in range(1, days + 1):
        p = max(0.0, r2(recent + trend * (d / 7)))
        delta = max(1.0, r2(p * (0.18 + vol * 0.05)))
        preds.append((p, max(0.0, r2(p - delta)), r2(p + delta)))
    total = 0.0
    for p, _, _ in preds:
        total += p
    m = total / days
    stock = 0 if stock is None else stock
    if m <= 0:
        cover, date, raw = None, None, False
    else:
        cover = stock / m
        raw = cover <= days
        date = as_of + dt.timedelta(days=math.ceil(cover)) if raw else None
    est = None if cover is None else r2(cover)
    threshold = max(1, min(days, max_days))
    at_risk = r2(m) >= min_demand and est is not None and est <= threshold
    return {"recent": recent, "previous": previous, "trend": trend, "std": std,
            "volatility": vol, "accuracy": acc, "predictions": preds,
            "total": r2(total), "average": r2(recent), "est": est, "date": date,
            "raw_at_risk": raw, "risk_avg": r2(m), "at_risk": at_risk}
