"""A plain-Python reading of the feeds, row by row, to check the Spark jobs against.

Written independently of the library and deliberately naive: every line is
decoded with ``json``, every list is looped over, and nothing is optimised.
Only for the small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

DAY = re.compile(r"(?:^|/)(\d{4}-\d{2}-\d{2})/")
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{4,6}Z$")

D, I, S, B = "double", "int", "string", "boolean"
Q = {"value": D, "unit": S}
VEHICLE = {
    "bvrId": S, "vdrId": S, "axleCount": I, "startTime": S, "metrologicalId": S, "weight": Q, "speed": Q,
    "temperatureRecordIds": [{"serialNumber": S, "stripesTemperature": [D]}],
    "axles": [{"index": I, "weight": Q, "distanceToPrevious": Q, "speed": Q, "wheels": [
        {"weight": Q, "speed": Q, "wheelPosition": S, "patches": [
            {"serialNumber": S, "weight": Q, "speed": Q, "length": Q, "width": Q}]}]}],
    "id": S, "laneId": S, "archived": B,
}
SENSOR = {
    "bvrId": S, "id": S, "metrologicalId": S, "startTime": S,
    "notifications": [{"notificationType": S, "title": S, "message": S}],
    "vehicleAxles": [{"wheels": [{"patchClusters": [{"deflectionResult": {"cummulativeDeflection": [
        {"serialNr": S, "channelNr": I, "data": [D]}]}}]}]}],
}


def _reject(_):
    raise ValueError("not a JSON number")


def load(value):
    """(is_record, well_formed, record with ill-fitting fields nulled)."""
    try:
        obj = json.loads(value, parse_constant=_reject)
    except ValueError:
        return False, False, None
    if not isinstance(obj, dict):
        return False, False, None
    return True, None, obj


def fit(value, typ):
    """(fits, value read by the declared type)."""
    if value is None:
        return True, None
    if isinstance(typ, dict):
        if not isinstance(value, dict):
            return False, None
        ok, out = True, {}
        for k, t in typ.items():
            f, v = fit(value.get(k), t)
            ok &= f
            out[k] = v
        return ok, out
    if isinstance(typ, list):
        if not isinstance(value, list):
            return False, None
        ok, out = True, []
        for x in value:
            f, v = fit(x, typ[0])
            ok &= f
            out.append(v)
        return ok, out
    if typ == D:
        good = isinstance(value, (int, float)) and not isinstance(value, bool)
        return good, float(value) if good else None
    if typ == I:
        good = isinstance(value, int) and not isinstance(value, bool) and -(2**31) <= value < 2**31
        return good, value if good else None
    if typ == S:
        return isinstance(value, str), value if isinstance(value, str) else None
    if typ == B:
        return isinstance(value, bool), value if isinstance(value, bool) else None
    raise AssertionError(typ)


def parse(rows, schema):
    """One dict per line: path, line, date, is_record, well_formed, rec."""
    out = []
    for path, line, value in rows:
        m = DAY.search(path)
        date = dt.date.fromisoformat(m.group(1)) if m else None
        is_rec, _, obj = load(value)
        wf, rec = (fit(obj, schema) if is_rec else (False, None))
        out.append({"path": path, "line": line, "value": value, "date": date, "is_record": is_rec,
                    "well_formed": is_rec and wf, "rec": rec})
    return out


def g(d, *keys):
    for k in keys:
        if d is None:
            return None
        d = d.get(k) if isinstance(d, dict) else (d[k] if k < len(d) else None)
    return d


def nf(x):
    """Sort key with nulls first, also inside lists."""
    if x is None:
        return (0,)
    if isinstance(x, list):
        return (1, tuple(nf(v) for v in x))
    return (1, x)


STAGED_V = ["date", "bvrId", "laneId", "speed", "startTime", "vdrId", "weight", "temperatureRecordIds_sn",
            "stripesTemperature", "wheelPosition", "patch_weight", "patch_length", "patch_width", "axleCount", "axle_index"]
STAGED_S = ["date", "bvrId", "num_patch_clusters", "channelNumber", "def_pos", "def_neg", "defData",
            "notificationType", "title", "message", "num_axles", "serialNumber"]


def flat_vehicles(parsed):
    for p in parsed:
        r = p["rec"]
        if not p["is_record"]:
            continue
        for t_pos, t in enumerate(r["temperatureRecordIds"] or []):
            for a_pos, a in enumerate(r["axles"] or []):
                for w_pos, w in enumerate(g(a, "wheels") or []):
                    for p_pos, pa in enumerate(g(w, "patches") or []):
                        yield (t_pos, a_pos, w_pos, p_pos), {
                            "date": p["date"], "bvrId": r["bvrId"], "laneId": r["laneId"], "speed": g(r, "speed", "value"),
                            "startTime": r["startTime"], "vdrId": r["vdrId"], "weight": g(r, "weight", "value"),
                            "temperatureRecordIds_sn": g(t, "serialNumber"), "stripesTemperature": g(t, "stripesTemperature"),
                            "wheelPosition": g(w, "wheelPosition"), "patch_weight": g(pa, "weight", "value"),
                            "patch_length": g(pa, "length", "value"), "patch_width": g(pa, "width", "value"),
                            "axleCount": r["axleCount"], "axle_index": g(a, "index"),
                        }


def dedup(flat, key, columns):
    best = {}
    for pos, row in flat:
        k = tuple(row[c] for c in key)
        order = (pos, tuple(nf(row[c]) for c in columns if c not in key))
        if k not in best or order < best[k][0]:
            best[k] = (order, row)
    return [row for _, row in best.values()]


def stage_vehicles(rows):
    return dedup(flat_vehicles(parse(rows, VEHICLE)), ("date", "bvrId", "axleCount", "patch_weight"), STAGED_V)


def data_text(data):
    return None if data is None else "[" + ", ".join("null" if x is None else repr(float(x)) for x in data) + "]"


def flat_sensors(parsed):
    for p in parsed:
        r = p["rec"]
        if not p["is_record"]:
            continue
        for n_pos, n in enumerate(r["notifications"] or []):
            for a_pos, a in enumerate(r["vehicleAxles"] or []):
                wheels = g(a, "wheels")
                for w_pos, w in enumerate(wheels or []):
                    clusters = g(w, "patchClusters")
                    for c_pos, c in enumerate(clusters or []):
                        for h_pos, h in enumerate(g(c, "deflectionResult", "cummulativeDeflection") or []):
                            data = g(h, "data")
                            vals = [x for x in (data or []) if x is not None]
                            yield (n_pos, a_pos, w_pos, c_pos, h_pos), {
                                "date": p["date"], "bvrId": r["bvrId"],
                                "num_patch_clusters": None if clusters is None else len(clusters),
                                "channelNumber": g(h, "channelNr"),
                                "def_pos": max(vals) if vals else None, "def_neg": min(vals) if vals else None,
                                "defData": data_text(data), "notificationType": g(n, "notificationType"),
                                "title": g(n, "title"), "message": g(n, "message"),
                                "num_axles": None if wheels is None else len(wheels), "serialNumber": g(h, "serialNr"),
                            }


def stage_sensors(rows):
    return dedup(flat_sensors(parse(rows, SENSOR)), ("date", "bvrId", "num_axles", "serialNumber", "defData"), STAGED_S)


def validate_vehicles(staged):
    counts = {}
    for r in staged:
        k = (r["date"], r["bvrId"], r["axleCount"])
        counts[k] = counts.get(k, 0) + 1
    return [r for r in staged if r["bvrId"] is not None and r["axleCount"] in range(1, 7)
            and counts[(r["date"], r["bvrId"], r["axleCount"])] == 4 * r["axleCount"]]


def validate_sensors(staged):
    return [r for r in staged if r["def_neg"] is not None and r["def_neg"] < -0.02 and r["num_axles"] in (1, 2)]


def half_up(x, places):
    if x is None:
        return None
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def _sides(valid_v, valid_s, key):
    vs, ss = {}, {}
    for r in valid_v:
        if r["bvrId"] is None or r["speed"] is None or r["weight"] is None or r["stripesTemperature"] is None:
            continue
        vs.setdefault(key(r), []).append(r)
    for r in valid_s:
        if r["bvrId"] is None or r["def_neg"] is None or r["def_pos"] is None:
            continue
        ss.setdefault(key(r), []).append(r)
    return vs, ss


def _first(rows):
    return min(rows, key=lambda r: tuple(nf(r[c]) for c in ("axle_index", "wheelPosition", "patch_weight", "axleCount")))


def mean(xs):
    return sum(xs) / len(xs)


def summarize(valid_v, valid_s):
    vs, ss = _sides(valid_v, valid_s, lambda r: (r["date"], r["bvrId"]))
    out = {}
    for k in vs.keys() & ss.keys():
        v, s = vs[k], ss[k]
        f = _first(v)
        out[k] = {
            "date": k[0], "bvrId": k[1], "record_time": f["startTime"], "axleCount": f["axleCount"],
            "average_speed": half_up(mean([r["speed"] for r in v]) * 3.6, 1),
            "average_wheel_weight": half_up(mean([r["weight"] for r in v]), 2),
            "deflection": mean([r["def_neg"] for r in s]),
            "average_stripes_temperature": f["stripesTemperature"],
        }
    return out


def metrics(valid_v, valid_s):
    vs, ss = _sides(valid_v, valid_s, lambda r: (r["date"], r["bvrId"]))
    out = {}
    for k in vs.keys() & ss.keys():
        v, s = vs[k], ss[k]
        negs = [r["def_neg"] for r in s]
        out[k] = {
            "date": k[0], "bvrId": k[1], "axleCount": _first(v)["axleCount"],
            "average_GVW": half_up(mean([r["weight"] for r in v]), 2),
            "average_speed": half_up(mean([r["speed"] for r in v]) * 3.6, 1),
            "average_wheel_weight": half_up(mean([r["patch_weight"] for r in v]), 2),
            "deflection_mean": mean(negs), "deflection_min": min(negs), "deflection_max": max(negs),
        }
    return out


def station_daily_traffic(rows):
    first = {}
    for p in parse(rows, VEHICLE):
        r = p["rec"]
        if not p["well_formed"] or r["bvrId"] is None:
            continue
        k = (p["date"], r["bvrId"])
        if k not in first or (p["path"], p["line"]) < first[k][0]:
            first[k] = ((p["path"], p["line"]), r)
    groups = {}
    for (date, _), (_, r) in first.items():
        groups.setdefault((date, r["metrologicalId"], r["laneId"]), []).append(r)
    out = {}
    for k, rs in groups.items():
        speeds = [g(r, "speed", "value") for r in rs if g(r, "speed", "value") is not None]
        weights = [g(r, "weight", "value") for r in rs if g(r, "weight", "value") is not None]
        out[k] = (len(rs), mean(speeds) * 3.6 if speeds else None, sum(weights) / 1000 if weights else None)
    return out


def iso_date(text):
    if text is None or not ISO.match(text):
        return None
    try:
        return dt.date.fromisoformat(text[:10]) if dt.datetime.fromisoformat(text[:19]) else None
    except ValueError:
        return None


def late_arrivals(feeds):
    out = set()
    for feed, (rows, schema) in feeds.items():
        for p in parse(rows, schema):
            if not p["well_formed"]:
                continue
            ev = iso_date(p["rec"]["startTime"])
            if ev is not None and p["date"] is not None and ev < p["date"]:
                out.add((feed, p["path"], p["line"], p["date"], p["rec"]["bvrId"], ev, (p["date"] - ev).days))
    return out


FORCE = {"id": S, "metrologicalId": S, "vehicleAxles": [{"wheels": [{"patchClusters": [
    {"forceRecords": [{"area": D, "serialNumber": S}]}]}]}]}


def hourly_lane_flow(rows):
    first = {}
    for p in parse(rows, VEHICLE):
        r = p["rec"]
        if not p["well_formed"] or r["bvrId"] is None or iso_date(r["startTime"]) is None:
            continue
        if r["bvrId"] not in first or (p["path"], p["line"]) < first[r["bvrId"]][0]:
            first[r["bvrId"]] = ((p["path"], p["line"]), r)
    groups = {}
    for _, r in first.values():
        hour = dt.datetime.fromisoformat(r["startTime"][:13] + ":00:00")
        groups.setdefault((r["laneId"], hour), []).append(g(r, "speed", "value"))
    return {k: (len(v), mean([x for x in v if x is not None]) * 3.6 if any(x is not None for x in v) else None)
            for k, v in groups.items()}


def unmatched(vrows, srows):
    sides = {}
    for side, rows, schema in (("vehicle", vrows, VEHICLE), ("sensor", srows, SENSOR)):
        for p in parse(rows, schema):
            if p["well_formed"] and p["rec"]["bvrId"] is not None:
                sides.setdefault((p["date"], p["rec"]["bvrId"]), set()).add(side)
    return {(d, b, f"{next(iter(s))}_only") for (d, b), s in sides.items() if len(s) == 1}


def duplicates(feeds):
    out = {}
    for feed, (rows, schema) in feeds.items():
        ids = {}
        for p in parse(rows, schema):
            if not p["well_formed"]:
                continue
            i = p["rec"]["id"] if feed == "force" else p["rec"]["bvrId"]
            if i is not None:
                ids.setdefault(i, []).append(p)
        for i, ps in ids.items():
            if len(ps) > 1:
                out[(feed, i)] = (len(ps), len({p["value"] for p in ps}), len({p["date"] for p in ps}))
    return out


def file_quality(files, feeds):
    stats = {}
    for feed, (rows, schema) in feeds.items():
        parsed = parse(rows, schema)
        seen = {}
        for p in sorted(parsed, key=lambda p: (p["path"], p["line"])):
            st = stats.setdefault(p["path"], [0, 0, 0, 0, 0, 0])
            st[0] += 1
            if p["value"].strip() == "":
                st[1] += 1
            elif not p["well_formed"]:
                st[2] += 1
            if p["well_formed"]:
                st[3] += 1
            k = (p["date"], p["value"])
            if k in seen:
                st[4] += 1
            seen[k] = True
            st[5] += len(p["value"].encode("utf-8")) + 1
    out = {}
    for path, feed, size, landed in files:
        m = DAY.search(path)
        date = dt.date.fromisoformat(m.group(1)) if m else None
        st = stats.get(path, [0, 0, 0, 0, 0, 0])
        limit = dt.datetime.combine(date, dt.time(), tzinfo=dt.timezone.utc) + dt.timedelta(hours=30)
        out[path] = (feed, date, st[0], st[1], st[2], st[3], st[4], size == st[5], landed > limit)
    return out


def _distinct_lines(parsed):
    seen = set()
    for p in parsed:
        k = (p["date"], p["value"])
        if k in seen:
            continue
        seen.add(k)
        yield p


def notification_counts(rows):
    groups = {}
    for p in _distinct_lines(parse(rows, SENSOR)):
        if not p["is_record"]:
            continue
        for n in p["rec"]["notifications"] or []:
            t = g(n, "notificationType")
            t = None if t is None else t.strip().upper()
            k = (p["date"], t, g(n, "title"))
            e = groups.setdefault(k, [0, set()])
            e[0] += 1
            e[1].add(p["value"])
    return {k: (v[0], len(v[1])) for k, v in groups.items()}


def temperature_sensor_daily(rows):
    groups = {}
    for p in _distinct_lines(parse(rows, VEHICLE)):
        if not p["well_formed"]:
            continue
        for t in p["rec"]["temperatureRecordIds"] or []:
            k = (p["date"], p["rec"]["metrologicalId"], g(t, "serialNumber"))
            e = groups.setdefault(k, [0, []])
            vals = g(t, "stripesTemperature")
            if vals is not None:
                e[0] += 1
                e[1] += [x for x in vals if x is not None]
    return {k: (v[0], len(v[1]), mean(v[1]) if v[1] else None, min(v[1]) if v[1] else None, max(v[1]) if v[1] else None)
            for k, v in groups.items()}


def waveforms(rows):
    for p in parse(rows, SENSOR):
        if not p["is_record"]:
            continue
        for a_pos, a in enumerate(p["rec"]["vehicleAxles"] or []):
            wheels = g(a, "wheels")
            for w_pos, w in enumerate(wheels or []):
                clusters = g(w, "patchClusters")
                for c_pos, c in enumerate(clusters or []):
                    for h_pos, h in enumerate(g(c, "deflectionResult", "cummulativeDeflection") or []):
                        data = g(h, "data")
                        vals = [x for x in (data or []) if x is not None]
                        yield p, (a_pos, w_pos, c_pos, h_pos), {
                            "serialNumber": g(h, "serialNr"), "channelNumber": g(h, "channelNr"),
                            "def_neg": min(vals) if vals else None, "def_pos": max(vals) if vals else None,
                            "n_samples": None if data is None else len(data), "n_valid": len(vals),
                            "num_axles": None if wheels is None else len(wheels),
                            "num_patch_clusters": None if clusters is None else len(clusters),
                        }


def deflection_sensor_health(rows):
    seen, groups = set(), {}
    for p, pos, w in waveforms(rows):
        k = (p["date"], p["value"], pos)
        if k in seen:
            continue
        seen.add(k)
        groups.setdefault((p["date"], w["serialNumber"]), []).append(w)
    out = {}
    for k, ws in groups.items():
        negs = [w["def_neg"] for w in ws if w["def_neg"] is not None]
        out[k] = (len(ws), sum(w["def_neg"] is None for w in ws), sum(w["def_neg"] is not None and w["def_neg"] < -0.02 for w in ws),
                  mean(negs) if negs else None, len({w["channelNumber"] for w in ws if w["channelNumber"] is not None}))
    return out


def force_records(rows):
    out = []
    for p in _distinct_lines(parse(rows, FORCE)):
        if not p["is_record"]:
            continue
        for a_pos, a in enumerate(p["rec"]["vehicleAxles"] or []):
            for w_pos, w in enumerate(g(a, "wheels") or []):
                for c_pos, c in enumerate(g(w, "patchClusters") or []):
                    for f_pos, f in enumerate(g(c, "forceRecords") or []):
                        out.append((p["date"], p["rec"]["id"], a_pos, w_pos, c_pos, f_pos, g(f, "area"), g(f, "serialNumber")))
    return out


def axle_agreement(vrows, srows):
    def firsts(rows, schema):
        best = {}
        for p in parse(rows, schema):
            if p["well_formed"] and p["rec"]["bvrId"] is not None:
                k = (p["date"], p["rec"]["bvrId"])
                if k not in best or (p["path"], p["line"]) < best[k][0]:
                    best[k] = ((p["path"], p["line"]), p["rec"])
        return {k: v[1] for k, v in best.items()}

    def wheel_counts(axles):
        return [None if g(a, "wheels") is None else len(a["wheels"]) for a in axles]

    v, s = firsts(vrows, VEHICLE), firsts(srows, SENSOR)
    out = {}
    for k in v.keys() & s.keys():
        va, sa = v[k]["axles"], s[k]["vehicleAxles"]
        listed = None if va is None else len(va)
        sens = None if sa is None else len(sa)
        agree = (listed is not None and sens == listed and None not in wheel_counts(va)
                 and wheel_counts(va) == wheel_counts(sa))
        out[k] = (v[k]["axleCount"], listed, sens, agree)
    return out


def clusters(rows):
    out = []
    for p in _distinct_lines(parse(rows, SENSOR)):
        if not p["is_record"]:
            continue
        for a_pos, a in enumerate(p["rec"]["vehicleAxles"] or []):
            wheels = g(a, "wheels")
            for w_pos, w in enumerate(wheels or []):
                cl = g(w, "patchClusters")
                for c_pos, c in enumerate(cl or []):
                    chans = g(c, "deflectionResult", "cummulativeDeflection") or []
                    vals = [x for h in chans for x in (g(h, "data") or []) if x is not None]
                    out.append((p["date"], p["rec"]["bvrId"], a_pos, w_pos, c_pos, len(wheels), len(cl),
                                [g(h, "serialNr") for h in chans], [g(h, "channelNr") for h in chans],
                                max(vals) if vals else None, min(vals) if vals else None, len(vals)))
    return out


def completeness(staged):
    groups = {}
    for r in staged:
        if r["bvrId"] is not None:
            k = (r["date"], r["bvrId"], r["axleCount"])
            groups[k] = groups.get(k, 0) + 1
    out = {}
    for (d, b, a), n in groups.items():
        exp = None if a is None else 4 * a
        out[(d, b, a)] = (exp, n, a is not None and 1 <= a <= 6 and n == exp)
    return out
