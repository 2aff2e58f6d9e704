"""Read and write delivery manifests: JSON arrays with one ``{"file": NAME}`` entry per source.

By default, a source is the file ``NAME.json`` or the directory ``NAME`` and contains JSON arrays.
An entry can override this with ``path`` (relative to the manifest) and ``layout``.
"""

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession

from orderlake.sources.filesystem import Location
from orderlake.sources.json_files import JsonSource

MANIFEST_FILE = "manifest.json"


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def parse_manifest(text: str | None) -> dict[str, dict]:
    """Return entries by source name, or an empty dict if ``text`` is not a valid JSON array."""
    try:
        entries = json.loads(text or "", parse_constant=_reject_json_constant)
    except ValueError:
        return {}
    by_name = {}
    for entry in entries if isinstance(entries, list) else []:
        name = entry.get("file") if isinstance(entry, dict) else None
        if name is not None:
            by_name[
                name if isinstance(name, str) else json.dumps(name, separators=",:")
            ] = entry
    return by_name


def read_manifest(spark: SparkSession, folder: str) -> dict[str, JsonSource]:
    """Read the manifest in ``folder`` and return its sources by name."""
    delivery_dir = Location(spark, folder)
    sources = {}
    for name, entry in parse_manifest(
        (delivery_dir / MANIFEST_FILE).read_text()
    ).items():
        path = entry.get("path", name)
        if ".." in path.split("/"):
            raise ValueError(f"the manifest points outside its delivery: {path}")
        if "path" not in entry and (delivery_dir / f"{name}.json").exists():
            path = f"{name}.json"
        sources[name] = JsonSource(
            f"{delivery_dir.path}/{path}", entry.get("layout", "array")
        )
    return sources


def write_manifest(
    spark: SparkSession, folder: str, sources: Mapping[str, JsonSource]
) -> None:
    """Write a manifest to ``folder`` listing ``sources``, which must be located under it."""
    delivery_dir = Location(spark, folder)
    prefix = f"{delivery_dir.path}/"
    entries = [
        {
            "file": name,
            "path": source.path.removeprefix(prefix),
            "layout": source.layout,
        }
        for name, source in sources.items()
    ]
    (delivery_dir / MANIFEST_FILE).write_text(json.dumps(entries, indent=2))
