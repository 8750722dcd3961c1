"""YAML document jobs against plain Python over the same files.

The expected rows are computed file by file with PyYAML's safe loader and
dictionaries, the slow and obvious way, and compared with the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd
import pytest
import yaml

from fleetops.plans import config

TABLE_SETS = ["tiny", "odd", "small"]


def load_files(base: str) -> pd.DataFrame:
    files = pd.read_parquet(f"{base}/yaml_files.parquet")
    return files.drop_duplicates("file_id")


def to_json_value(doc):
    """The document as JSON would carry it: dates as ISO text, keys as text."""
    text = json.dumps(doc, default=lambda o: o.isoformat() if isinstance(o, (dt.date, dt.datetime)) else str(o),
                      allow_nan=False)
    return json.loads(text)


def parse(body):
    """(documents, None) for a readable stream, ([], message) otherwise."""
    try:
        return [to_json_value(d) for d in yaml.safe_load_all(body)], None
    except Exception as exc:  # any failure makes the whole file an error row
        return [], str(exc) or type(exc).__name__


def parsed_files(base: str) -> dict[int, tuple[pd.Series, list, str | None]]:
    files = load_files(base)
    return {int(r.file_id): (r, *parse(r.body)) for r in files.itertuples() if r.kind != "template"}


def text_of(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def chosen_bundles(base: str):
    """Documents of each deployment's newest bundle file, or None when it is unreadable."""
    files = load_files(base)
    bundles = files[files.kind == "bundle"].sort_values(["collected_at", "file_id"])
    newest = bundles.groupby("deployment").tail(1)
    out = {}
    for r in newest.itertuples():
        docs, err = parse(r.body)
        out[r.deployment] = (int(r.file_id), None if err else docs)
    return out


def merged_applications(docs):
    apps: dict[str, dict] = {}
    for doc in docs:
        if not isinstance(doc, dict):
            continue
        amap = doc["applications"] if "applications" in doc else doc.get("services")
        if not isinstance(amap, dict):
            continue
        for name, entry in amap.items():
            fields = apps.setdefault(name, {})
            if isinstance(entry, dict):
                fields.update(entry)
    return apps


def expected_applications(base: str):
    rows = set()
    for dep, (file_id, docs) in chosen_bundles(base).items():
        if docs is None:
            continue
        for name, f in merged_applications(docs).items():
            options = f.get("options")
            opts = None if not isinstance(options, dict) else tuple(sorted(
                (k, text_of(v)) for k, v in options.items()))
            to = f.get("to")
            placement = ",".join(text_of(t) for t in to) if isinstance(to, list) else None
            units = f.get("num_units")
            rows.add((dep, file_id, name, text_of(f.get("charm")),
                      units if isinstance(units, int) and not isinstance(units, bool) else None,
                      f.get("expose") is True, text_of(f.get("constraints")), opts, placement))
    return rows


def endpoint(side: str):
    app, _, ep = side.partition(":")
    return app, (ep if ":" in side else None)


def expected_relations(base: str):
    rows = set()
    for dep, (_, docs) in chosen_bundles(base).items():
        for doc in docs or []:
            rels = doc.get("relations") if isinstance(doc, dict) else None
            for pair in rels if isinstance(rels, list) else []:
                if not (isinstance(pair, list) and len(pair) == 2 and all(isinstance(s, str) for s in pair)):
                    continue
                a, b = sorted((endpoint(pair[0]), endpoint(pair[1])), key=lambda e: (e[0], e[1] is not None, e[1] or ""))
                rows.add((dep, a[0], a[1], b[0], b[1]))
    return rows


def expected_placements(base: str):
    rows = set()
    for dep, (_, docs) in chosen_bundles(base).items():
        if docs is None:
            continue
        machines = set()
        for doc in docs:
            if isinstance(doc, dict) and isinstance(doc.get("machines"), dict):
                machines |= set(doc["machines"])
        for name, f in merged_applications(docs).items():
            to = f.get("to")
            for t in to if isinstance(to, list) else []:
                target = text_of(t)
                rows.add((dep, name, target, target in machines or target.split("/", 1)[0] in machines))
    return rows


def leaves(prefix, value):
    if isinstance(value, dict):
        for k, v in value.items():
            yield from leaves(f"{prefix}.{k}" if prefix else str(k), v)
    else:
        yield prefix, text_of(value)


def expected_value_layers(base: str):
    best: dict[tuple, tuple] = {}
    for file_id, (r, docs, err) in parsed_files(base).items():
        if r.kind != "values" or err or not docs or not isinstance(docs[0], dict):
            continue
        m = re.match(r"^values/(\d+)-", r.path)
        priority = int(m.group(1))
        for path, value in leaves("", docs[0]):
            key = (r.deployment, path)
            cand = (priority, file_id, value, r.path)
            if key not in best or cand[:2] > best[key][:2]:
                best[key] = cand
    return {(d, p, v, layer) for (d, p), (_, _, v, layer) in best.items()}


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_yaml_documents_match_pyyaml(spark, request, tables):
    base = request.getfixturevalue(tables)
    expected = parsed_files(base)
    got = config.yaml_document_rows_job(spark, base).collect()
    by_file: dict[int, list] = {}
    for r in got:
        by_file.setdefault(r.file_id, []).append(r)
    assert set(by_file) == set(expected)
    for file_id, (src, docs, err) in expected.items():
        rows = sorted(by_file[file_id], key=lambda r: -1 if r.doc_no is None else r.doc_no)
        assert all((r.deployment, r.kind, r.path) == (src.deployment, src.kind, src.path) for r in rows)
        if err is not None:
            assert len(rows) == 1 and rows[0].ok is False and rows[0].doc_no is None and rows[0].json is None
            assert rows[0].error
        else:
            assert [r.doc_no for r in rows] == list(range(len(docs)))
            assert all(r.ok and r.error is None for r in rows)
            assert [json.loads(r.json) for r in rows] == docs


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_value_layers_match_python(spark, request, tables):
    base = request.getfixturevalue(tables)
    got = [tuple(r) for r in config.merge_value_layers(spark, base)
           .select("deployment", "path", "value", "winning_layer").collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected_value_layers(base)
