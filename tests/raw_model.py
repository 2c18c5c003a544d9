"""Consolidation and grading of sites in plain Python, from the raw tables, for tests.

Like :mod:`tests.model`, which continues from here, it loops over rows the way the rules read.
"""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq

TOL = 0.2
LAST = "2026/02"


def tables(data_dir, *names):
    return {n: pq.read_table(os.path.join(data_dir, f"{n}.parquet")).to_pylist() for n in names}


def number(text):
    """A text of digits with white space around it as an integer, else None."""
    text = "" if text is None else str(text).strip()
    return int(text) if text.isascii() and text.isdigit() and int(text) < 2**63 else None


def live(registry):
    return [r for r in registry if r["estado_contribuyente"] is not None
            and r["estado_contribuyente"].rstrip(" ").upper() != "SUSPENDIDO"]


def representatives(t):
    """Each listed employer's representative that the payroll knows, chosen by the smallest address."""
    keys = {number(k["numero_ruc"]) for k in t["key_list"] if k["lista"] == "prospecting"} - {None}
    employers = {p["ruc_empleador"] for p in t["payroll_affiliates"]} & keys
    people = {p["cedula_afiliado"] for p in t["payroll_affiliates"]}
    found = defaultdict(list)
    for r in t["taxpayer_registry"]:
        person = r["identificacion_representante_legal"]
        if r["numero_ruc"] in employers and person in people:
            address = r["direccion_completa"]
            found[r["numero_ruc"]].append((address is not None, address or "", person))
    return {ruc: min(rows)[2] for ruc, rows in found.items()}


def consolidated(t):
    """One dict for each match of a live registry row, its monthly sales and its balances."""
    sales, balances, people = defaultdict(list), defaultdict(list), representatives(t)
    for s in t["site_month_summary"]:
        key = number(s["ruc"]), number(s["codigo_establecimiento"])
        amounts = [None if s[c] is None else float(s[c]) for c in ("numero_facturas", "total_facturas", "ticket_promedio")]
        sales[key].append((number(s["id_establecimiento"]), s["tabla_origen"][-7:].replace("_", "/"), *amounts))
    for b in t["balance_accounts"]:
        if b["cuenta"] == "CUENTA_401":
            balances[b["ruc"]].append((b["nombre"], b["descripcion_rama"], b["valor"]))
    rows = []
    for r in live(t["taxpayer_registry"]):
        ruc, kind = r["numero_ruc"], r["tipo_contribuyente"]
        person = number(people.get(ruc))
        rep_id = None if person is None else f"{person:010d}"
        if kind == "PERSONA NATURAL" and rep_id is None:
            rep_id = f"{ruc:013d}"[:10]
        for site_id, period, count, amount, ticket in sales.get((ruc, r["numero_establecimiento"]), [(None,) * 5]):
            for name, sector, balance in balances.get(ruc, [(None,) * 3]):
                rows.append({
                    "taxpayer_id": ruc, "site_no": r["numero_establecimiento"], "legal_name": r["razon_social"],
                    "site_name": r["nombre_fantasia_comercial"], "regime": r["clase_contribuyente"], "kind": kind,
                    "activity": r["actividad_economica"], "site_id": site_id, "period": period, "invoice_count": count,
                    "amount": amount, "avg_ticket": ticket, "filer_name": name, "sector": sector, "balance": balance,
                    "rep_id": rep_id,
                })
    return rows


def stable_mean(values):
    values = sorted(v for v in values if v is not None)
    for size in range(len(values), 1, -1):
        for start in range(len(values) - size + 1):
            run = values[start : start + size]
            mean = sum(run) / size
            if mean != 0 and max(abs(run[0] - mean), abs(run[-1] - mean)) <= mean * TOL:
                return mean
    return values[len(values) // 2] if values else None


def level(months, expected):
    """Confidence level 0 to 3 of a series of month rows."""
    measures = [[m[c] for m in months] for c in ("invoice_count", "amount", "avg_ticket")]
    if not months or any(v is None or v == 0 for series in measures for v in series):
        return 0
    if len(months) < expected:
        return 1
    for series in measures:
        mean = stable_mean(series)
        if any(v < mean * (1 - TOL) or v > mean * (1 + TOL) for v in series):
            return 2
    return 3


def series_of(rows):
    """Month rows of each site that sells."""
    series = defaultdict(list)
    for r in rows:
        if r["site_id"] is not None:
            series[r["site_id"]].append(r)
    return series


def graded(rows):
    """Each selling site with its attributes, totals, level and estimated revenue."""
    sites = {}
    for site, months in series_of(rows).items():
        months.sort(key=lambda m: (m["period"], m["balance"] is not None, m["balance"] or 0))
        amounts = [m["amount"] for m in months]
        tickets = [m["avg_ticket"] for m in months if m["avg_ticket"] is not None]
        grade = level(months, 14)
        revenue = None
        if grade:
            mean = stable_mean(amounts)
            lifts = grade < 3 and mean > 0
            revenue = sum(mean if lifts and a < mean * (1 - TOL) else a for a in amounts)
        sites[site] = months[0] | {
            "n_periods": len(months), "invoice_count": sum(m["invoice_count"] or 0 for m in months),
            "avg_ticket": sum(tickets) / len(tickets) if tickets else None, "level": grade, "revenue": revenue,
        }
    return sites
