"""Reference implementation of export parsing, one file at a time with the standard library."""

import csv
import gzip
import hashlib
import io
import json
import re
import tarfile
import zipfile
import zlib
from datetime import UTC, datetime
from typing import NamedTuple

BOM = "\ufeff"
LISTS = {
    "Saved Places.json": "saved",
    "Favourite places.csv": "favourite",
    "Want to go.csv": "wishlist",
}

csv.field_size_limit(1 << 30)


class Record(NamedTuple):
    number: int
    cid: str | None
    name: str | None
    latitude: float | None = None
    longitude: float | None = None
    url: str | None = None


def accepted(records: list[Record] | None) -> list[Record]:
    return [record for record in records or [] if record.cid is not None]


def list_of(file_name: str) -> str | None:
    return next(
        (
            list_type
            for name, list_type in LISTS.items()
            if name.split(".")[0] in file_name
        ),
        None,
    )


def normalize_name(name: str | None) -> str:
    return re.sub(r"[ \t\r\n]+", " ", (name or "").lower()).strip(" ")


def csv_table(text: str | None) -> list[dict] | None:
    if text is None:
        return None
    try:
        reader = csv.reader(
            io.StringIO(text.removeprefix(BOM), newline=""), strict=True
        )
        header, *rows = [row for row in reader if row] or [[]]
    except csv.Error:
        return None
    if len(set(header)) < len(header) or any(len(row) > len(header) for row in rows):
        return None
    return [dict.fromkeys(header, "") | dict(zip(header, row)) for row in rows]


def csv_list(text: str | None) -> list[Record] | None:
    def parse_row(number: int, row: dict) -> Record:
        match = re.search(r"0x[0-9a-f]+:0x([0-9a-f]+)\Z", row.get("URL", ""))
        cid = match and str(int(match[1], 16))
        return Record(number, cid, row.get("Title"), url=row.get("URL"))

    rows = csv_table(text)
    return rows and [parse_row(*numbered_row) for numbered_row in enumerate(rows, 1)]


def pins_list(text: str | None) -> list[Record] | None:
    def parse_coordinate(field: str) -> float | None:
        return float(field) if re.fullmatch(r"[-+.0-9eE]+", field) else None

    def parse_row(number: int, row: dict) -> Record:
        coordinates = [parse_coordinate(row.get(axis, "")) for axis in ("lat", "lon")]
        return Record(number, row.get("cid") or None, row.get("name"), *coordinates)

    rows = csv_table(text)
    return rows and [parse_row(*numbered_row) for numbered_row in enumerate(rows, 1)]


def _get_nested(value, expected_type: type, *path: str):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value if isinstance(value, expected_type) else None


def geojson_list(text: str | None) -> list[Record] | None:
    try:
        document = json.loads(
            (text or "").removeprefix(BOM), parse_int=float, parse_constant=int
        )
    except ValueError:
        return None
    if (features := _get_nested(document, list, "features")) is None:
        return None
    records = []
    for number, feature in enumerate(features, 1):
        url = _get_nested(feature, str, "properties", "google_maps_url")
        name = _get_nested(feature, str, "properties", "location", "name")
        point = _get_nested(feature, list, "geometry", "coordinates")
        if "://maps.example.com/?cid=" not in (url or ""):
            records.append(Record(number, None, name, url=url))
        elif point is None or not all(
            isinstance(coordinate, float | None) for coordinate in point
        ):
            return None
        else:
            longitude, latitude = [*point, None, None][:2]
            records.append(
                Record(number, url.split("=")[1], name, latitude, longitude, url)
            )
    return records


def parse_records(file_name: str, text: str | None) -> list[Record] | None:
    if file_name.endswith(".json"):
        return geojson_list(text)
    return csv_list(text) if file_name.endswith(".csv") else None


def parse_export_time(path: str) -> int | None:
    match = re.search(r"takeout-([0-9]{8}T[0-9]{6})Z", path)
    try:
        exported_at = datetime.strptime(match[1] if match else "", "%Y%m%dT%H%M%S")
    except ValueError:
        return None
    return int(exported_at.replace(tzinfo=UTC).timestamp()) * 1000


def read_list_entries(file: dict) -> dict[str, tuple[str, str]] | None:
    """Return the name and text of the first entry for each list present, or None if unreadable."""
    try:
        if file["path"].endswith(".tgz"):
            tar = tarfile.open(fileobj=io.BytesIO(gzip.decompress(file["content"])))
            names, read = tar.getnames(), lambda name: tar.extractfile(name).read()
        else:
            archive = zipfile.ZipFile(io.BytesIO(file["content"]))
            names, read = archive.namelist(), archive.read
        first_matches = {
            list_file: name
            for name in names[::-1]
            for list_file in LISTS
            if name.endswith(list_file)
        }
        return {
            list_file: (name, read(name).decode(errors="replace"))
            for list_file, name in first_matches.items()
        }
    except (zipfile.BadZipFile, tarfile.TarError, zlib.error, EOFError, OSError):
        return None


class InspectionResult(NamedTuple):
    status: str
    member: str | None = None
    lists: tuple[tuple[str, list[Record]], ...] = ()


def assess(file: dict, suffixes: tuple[str, ...] = (".zip",)) -> InspectionResult:
    if parse_export_time(file["path"]) is None:
        return InspectionResult("undated")
    if not file["path"].endswith(suffixes):
        return InspectionResult("unsupported")
    if (entries := read_list_entries(file)) is None:
        return InspectionResult("unreadable")
    if missing := [name for name in LISTS if name not in entries]:
        return InspectionResult("missing_member", missing[0])
    records = {name: parse_records(name, entries[name][1]) for name in LISTS}
    if malformed := [name for name in LISTS if records[name] is None]:
        return InspectionResult("malformed_member", malformed[0])
    return InspectionResult(
        "ok", lists=tuple((LISTS[name], accepted(records[name])) for name in LISTS)
    )


def content_hash(file: dict) -> str:
    return hashlib.sha256(file["content"]).hexdigest()


def ingest(files: list[dict], archives: list[dict], history: list[dict]) -> list[tuple]:
    """Load the files sequentially and return the new history rows, prefixed by archive hash."""
    registry = {
        row["hash"]: (row["id"], row["owner_id"], row["created_at"]) for row in archives
    }
    last_id = max((row["id"] for row in archives), default=0)
    seen_keys = {(row["cid"], row["type"], row["archive_id"]) for row in history}
    new_rows = []
    for file in sorted(files, key=lambda file: file["file_id"]):
        digest = content_hash(file)
        exported_at = parse_export_time(file["path"])
        if exported_at is not None and digest not in registry:
            last_id += 1
            registry[digest] = (last_id, file["owner_id"], exported_at)
        for list_type, records in assess(file).lists:
            archive_id, owner_id, created_at = registry[digest]
            for _, cid, *values, _ in records:
                if (cid, list_type, archive_id) not in seen_keys:
                    seen_keys.add((cid, list_type, archive_id))
                    new_rows.append(
                        (
                            digest,
                            owner_id,
                            cid,
                            list_type,
                            *values,
                            created_at,
                            archive_id,
                        )
                    )
    return new_rows


def is_one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )
