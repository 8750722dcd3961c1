"""Load collected YAML files as one row per document.

Each file body is read as a YAML 1.1 stream with safe types only.  The YAML
parse is the one step that runs in Python: ``mapInPandas`` hands Arrow
batches of file rows to a small parser, and each document comes back as JSON
text.  All further navigation of the documents (bundles, overlays, client
configs, credentials, value layers) happens in Spark on that JSON, as
VARIANT values.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
import yaml
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LOADER = getattr(yaml, "CSafeLoader", None) or yaml.SafeLoader

# Ship this module's functions to Python workers by value, so executors need
# PyYAML but not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DOC_SCHEMA = ("file_id bigint, deployment string, kind string, path string, doc_no int, "
              "json string, ok boolean, error string")


def _text_keys(doc):
    """Mapping keys that JSON cannot hold, such as dates, as text."""
    if isinstance(doc, dict):
        key = lambda k: k if k is None or isinstance(k, (str, int, float)) else \
            k.isoformat() if hasattr(k, "isoformat") else str(k)
        return {key(k): _text_keys(v) for k, v in doc.items()}
    return [_text_keys(v) for v in doc] if isinstance(doc, list) else doc


def _to_json(doc) -> str:
    # Dates and times become ISO text.
    return json.dumps(_text_keys(doc), default=lambda o: o.isoformat() if hasattr(o, "isoformat") else str(o),
                      allow_nan=False)


def parse_yaml_stream(body: str | None) -> tuple[list[str], str | None]:
    """JSON text of every document in ``body``, or an error message.

    A file that fails anywhere yields no documents and a non-empty error.
    """
    if body is None:
        return [], "empty body"
    try:
        return [_to_json(d) for d in yaml.load_all(body, Loader=_LOADER)], None
    except Exception as exc:  # any parse or conversion failure makes an error row
        msg = str(exc).strip() or type(exc).__name__
        return [], msg


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = {k: [] for k in ("file_id", "deployment", "kind", "path", "doc_no", "json", "ok", "error")}
        for fid, dep, kind, path, body in zip(pdf["file_id"], pdf["deployment"], pdf["kind"], pdf["path"],
                                              pdf["body"]):
            docs, err = parse_yaml_stream(body)
            rows = [(i, d, True, None) for i, d in enumerate(docs)] if err is None else [(None, None, False, err)]
            for doc_no, js, ok, e in rows:
                out["file_id"].append(fid)
                out["deployment"].append(dep)
                out["kind"].append(kind)
                out["path"].append(path)
                out["doc_no"].append(doc_no)
                out["json"].append(js)
                out["ok"].append(ok)
                out["error"].append(e)
        frame = pd.DataFrame(out)
        frame["doc_no"] = frame["doc_no"].astype("Int32")
        yield frame


def yaml_document_rows(files: DataFrame) -> DataFrame:
    """One row per YAML document of every file; unreadable files give one error row.

    ``files`` has file_id, deployment, kind, path and body; repeated file rows
    (same file_id) are read once.
    """
    src = files.select("file_id", "deployment", "kind", "path", "body").dropDuplicates(["file_id"])
    return src.mapInPandas(_parse_batches, DOC_SCHEMA)


def as_variant(json_text) -> F.Column:
    """Parse JSON text into a VARIANT, NULL when it is not valid JSON."""
    return F.try_parse_json(json_text)
