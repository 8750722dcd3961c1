"""Account and client config jobs against plain Python over the same files."""

from __future__ import annotations

import pandas as pd
import pytest

from fleetops.plans import config

from .test_documents import TABLE_SETS, load_files, parse, text_of

OUTPUT_FIELDS = {
    "privcloud": [("username", "username"), ("tenant-name", "project-name"),
                  ("user-domain-name", "user-domain-name"), ("project-domain-name", "project-domain-name")],
    "vcenter": [("user", "user")],
    "pubcloud-a": [("access-key", "access-key-id")],
    "pubcloud-b": [("file", "file")],
}
REGION_NAME = {"privcloud": "region", "vcenter": "datacenter"}
NEEDED = {
    "privcloud": ["username", "password", "tenant-name", "user-domain-name", "project-domain-name"],
    "vcenter": ["user", "password"],
    "pubcloud-a": ["access-key", "secret-key"],
    "pubcloud-b": ["file"],
}


def newest_first_documents(base: str, kind: str) -> dict[str, object]:
    """First document of each deployment's newest readable file of ``kind``."""
    files = load_files(base)
    out = {}
    for r in files[files.kind == kind].sort_values(["collected_at", "file_id"]).itertuples():
        docs, err = parse(r.body)
        if err is None and docs:
            out[r.deployment] = docs[0]
    return out


def accounts(base: str):
    """(deployment, provider, region, has_cloud, {credential: details})."""
    docs = newest_first_documents(base, "credentials")
    deps = pd.read_parquet(f"{base}/deployments.parquet")
    for d in deps.itertuples():
        doc = docs.get(d.deployment)
        root = None
        if isinstance(doc, dict):
            root = doc["local-credentials"] if "local-credentials" in doc else doc.get("credentials")
        entry = root.get(d.cloud) if isinstance(root, dict) else None
        creds = entry.get("cloud-credentials") if isinstance(entry, dict) else None
        creds = creds if isinstance(creds, dict) else {}
        details = {name: (c.get("details") if isinstance(c, dict) and isinstance(c.get("details"), dict) else None)
                   for name, c in creds.items()}
        region = None if pd.isna(d.region) else d.region
        yield d.deployment, d.provider_type, region, entry is not None, details


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_normalized_accounts_match_python(spark, request, tables):
    base = request.getfixturevalue(tables)
    expected = set()
    for dep, provider, region, _, creds in accounts(base):
        for name, details in creds.items():
            for src, out in OUTPUT_FIELDS.get(provider, []):
                value = text_of((details or {}).get(src))
                if value is not None:
                    expected.add((dep, name, out, value))
            if provider in REGION_NAME and region is not None:
                expected.add((dep, name, REGION_NAME[provider], region))
    got = [tuple(r) for r in config.normalize_accounts(spark, base)
           .select("deployment", "credential", "field", "value").collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected
    secrets = {"password", "secret-key"}
    assert not any(field in secrets for _, _, field, _ in got)


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_credential_gaps_match_python(spark, request, tables):
    base = request.getfixturevalue(tables)
    expected = set()
    for dep, provider, _, has_cloud, creds in accounts(base):
        if provider not in NEEDED:
            continue
        if not has_cloud:
            expected.add((dep, None, "*"))
            continue
        for name, details in creds.items():
            for f in NEEDED[provider]:
                if (details or {}).get(f) is None:
                    expected.add((dep, name, f))
    got = [tuple(r) for r in config.credential_gaps(spark, base)
           .select("deployment", "credential", "missing_field").collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected


def renamed(base: str):
    """(file_id, deployment, host, collected_at, section, position, name, ref_cluster, ref_user) rows."""
    models = dict(pd.read_parquet(f"{base}/deployments.parquet")[["deployment", "model"]].itertuples(index=False))
    files = load_files(base)
    for r in files[files.kind == "client_config"].itertuples():
        docs, err = parse(r.body)
        if err is not None or not docs or r.deployment not in models:
            continue
        doc, model = docs[0], models[r.deployment]
        for section in ("users", "clusters", "contexts"):
            entries = doc.get(section) if isinstance(doc, dict) else None
            for pos, e in enumerate(entries if isinstance(entries, list) else []):
                e = e if isinstance(e, dict) else {}
                ctx = e.get("context") if isinstance(e.get("context"), dict) else {}
                name = model if pos == 0 else text_of(e.get("name"))
                ref_c = ref_u = None
                if section == "contexts":
                    ref_c = model if pos == 0 else text_of(ctx.get("cluster"))
                    ref_u = model if pos == 0 else text_of(ctx.get("user"))
                yield int(r.file_id), r.deployment, r.host, r.collected_at, section, pos, name, ref_c, ref_u


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_renamed_references_match_python(spark, request, tables):
    base = request.getfixturevalue(tables)
    expected = {(f, d, s, p, n, c, u) for f, d, _, _, s, p, n, c, u in renamed(base)}
    got = [tuple(r) for r in config.rename_config_references(spark, base)
           .select("file_id", "deployment", "section", "position", "name", "ref_cluster", "ref_user").collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_merged_client_configs_match_python(spark, request, tables):
    base = request.getfixturevalue(tables)
    rows = sorted(renamed(base), key=lambda r: (r[3], r[0], -r[5]), reverse=True)
    winners = {}
    for f, d, host, _, s, _, n, c, u in rows:
        winners.setdefault((host, s, n), (host, s, n, f, d, c, u))
    got = [tuple(r) for r in config.client_config_merge(spark, base)
           .select("host", "section", "name", "file_id", "deployment", "ref_cluster", "ref_user").collect()]
    assert len(got) == len(set(got))
    assert set(got) == set(winners.values())
